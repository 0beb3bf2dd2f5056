"""The ancestor job written as plain SQL (DuckDB dialect).

An independent restatement of the group and taxonomy jobs over the tables
``group_lines``, ``taxonomy`` and ``clade_panels``: recursive common table
expressions climb the parent links one step at a time where the DataFrame code
doubles pointers, and the last common ancestor is chosen as the common
ancestor nearest to one member taxon rather than by the farthest distance.
Tests run both forms over the same tables and compare rows.
"""

from __future__ import annotations

# Longest parent chain the recursive steps follow; taxonomies are far shallower.
_CHAIN_LIMIT = 1000

_STEPS: dict[str, str] = {
    "toks": """
        SELECT line_no, regexp_extract_all(line, '\\S+') AS t FROM group_lines""",
    "labelled": """
        SELECT line_no, t[1] AS group_id, t[2:] AS members FROM toks WHERE len(t) > 0""",
    "groups": """
        SELECT group_id, line_no, members FROM labelled
        WHERE group_id IN (SELECT group_id FROM labelled GROUP BY group_id HAVING count(*) = 1)""",
    "members": """
        SELECT g.group_id, CAST(p.i - 1 AS INTEGER) AS pos, g.members[p.i] AS sequence_id,
               TRY_CAST(regexp_extract(g.members[p.i], '([0-9]+)[|].', 1) AS BIGINT) AS taxon_id
        FROM groups g, LATERAL (SELECT unnest(range(1, len(g.members) + 1)) AS i) p
        UNION ALL
        SELECT group_id, NULL, NULL, NULL FROM groups WHERE len(members) = 0""",
    "composition": """
        SELECT group_id, taxon_id, count(*) AS n_sequences FROM members
        WHERE taxon_id IS NOT NULL GROUP BY group_id, taxon_id""",
    "filtered": """
        SELECT c.* FROM composition c
        WHERE NOT EXISTS (
          SELECT 1 FROM composition o
          WHERE o.group_id = c.group_id AND o.taxon_id <> c.taxon_id
            AND c.n_sequences = 1 AND o.n_sequences > 1 AND o.n_sequences >= 10
            AND (SELECT count(*) FROM composition k WHERE k.group_id = c.group_id) = 2)""",
    "nodes": """
        SELECT DISTINCT tax_id, parent_id, rank, tax_name FROM taxonomy
        WHERE tax_id IN (SELECT tax_id FROM (SELECT DISTINCT tax_id, parent_id, rank, tax_name FROM taxonomy)
                         GROUP BY tax_id HAVING count(*) = 1)""",
    "conflicts": """
        SELECT tax_id FROM (SELECT DISTINCT tax_id, parent_id, rank, tax_name FROM taxonomy)
        GROUP BY tax_id HAVING count(*) > 1""",
    "steps": """
        SELECT n.tax_id, n.parent_id FROM nodes n
        WHERE n.parent_id IS NOT NULL AND n.parent_id <> n.tax_id
          AND n.parent_id IN (SELECT tax_id FROM nodes)""",
    "reach": f"""
        SELECT tax_id, tax_id AS ancestor_id FROM nodes
        UNION
        SELECT r.tax_id, s.parent_id FROM reach r JOIN steps s ON s.tax_id = r.ancestor_id""",
    "roots": """
        SELECT tax_id FROM nodes WHERE tax_id NOT IN (SELECT tax_id FROM steps)""",
    "depths": """
        SELECT n.tax_id, rt.ancestor_id AS root_id,
               CASE WHEN rt.ancestor_id IS NULL THEN NULL ELSE CAST(c.cnt - 1 AS INTEGER) END AS depth
        FROM nodes n
        LEFT JOIN (SELECT tax_id, ancestor_id FROM reach
                   WHERE ancestor_id IN (SELECT tax_id FROM roots)) rt ON rt.tax_id = n.tax_id
        LEFT JOIN (SELECT tax_id, count(*) AS cnt FROM reach GROUP BY tax_id) c ON c.tax_id = n.tax_id""",
    "cyclic": """
        SELECT s.tax_id FROM steps s JOIN reach r ON r.tax_id = s.parent_id AND r.ancestor_id = s.tax_id""",
    "in_use": """
        SELECT DISTINCT taxon_id FROM {comp} WHERE taxon_id IN (SELECT tax_id FROM nodes)""",
    "lineage": f"""
        SELECT taxon_id, taxon_id AS ancestor_id, 0 AS distance FROM in_use
        UNION ALL
        SELECT l.taxon_id, s.parent_id, l.distance + 1 FROM lineage l JOIN steps s ON s.tax_id = l.ancestor_id
        WHERE l.distance < {_CHAIN_LIMIT}""",
    "coverage": """
        SELECT c.group_id, l.ancestor_id AS clade_id, count(*) AS n_taxa_under,
               CAST(max(l.distance) AS INTEGER) AS max_distance
        FROM {comp} c JOIN lineage l ON l.taxon_id = c.taxon_id
        GROUP BY c.group_id, l.ancestor_id""",
    "sizes": """
        SELECT g.group_id, count(c.taxon_id) AS n_taxa, coalesce(sum(c.n_sequences), 0) AS n_sequences
        FROM groups g LEFT JOIN {comp} c ON c.group_id = g.group_id GROUP BY g.group_id""",
    "first_taxon": """
        SELECT group_id, min(taxon_id) AS taxon_id FROM {comp} GROUP BY group_id""",
    "lca": """
        SELECT s.group_id,
          CASE WHEN s.n_taxa = 0 THEN NULL
               WHEN s.n_taxa = 1 THEN (SELECT taxon_id FROM first_taxon p WHERE p.group_id = s.group_id)
               WHEN EXISTS (SELECT 1 FROM {comp} c WHERE c.group_id = s.group_id
                            AND c.taxon_id NOT IN (SELECT tax_id FROM nodes)) THEN NULL
               ELSE (SELECT l.ancestor_id FROM first_taxon p
                     JOIN lineage l ON l.taxon_id = p.taxon_id
                     JOIN coverage v ON v.group_id = p.group_id AND v.clade_id = l.ancestor_id
                     WHERE p.group_id = s.group_id AND v.n_taxa_under = s.n_taxa
                     ORDER BY l.distance LIMIT 1)
          END AS ancestor_id,
          CASE WHEN s.n_taxa = 0 THEN 'empty'
               WHEN EXISTS (SELECT 1 FROM {comp} c WHERE c.group_id = s.group_id
                            AND c.taxon_id NOT IN (SELECT tax_id FROM nodes)) THEN 'unknown_taxon'
               WHEN s.n_taxa > 1 AND NOT EXISTS (
                      SELECT 1 FROM coverage v WHERE v.group_id = s.group_id AND v.n_taxa_under = s.n_taxa)
                 THEN 'disconnected'
               ELSE 'ok' END AS status
        FROM sizes s""",
    "named": """
        SELECT a.group_id, a.ancestor_id, n.tax_name AS ancestor_name, s.n_taxa, s.n_sequences, a.status
        FROM lca a JOIN sizes s ON s.group_id = a.group_id
        LEFT JOIN nodes n ON n.tax_id = a.ancestor_id""",
    "panel": """
        SELECT a.group_id, CAST(p.pos AS INTEGER) AS pos, p.clade_id, n.tax_name AS clade_name,
               coalesce(v.n_taxa_under, 0) AS n_taxa_under
        FROM named a JOIN (SELECT DISTINCT ancestor_id, pos, clade_id FROM clade_panels) p
          ON p.ancestor_id = a.ancestor_id
        LEFT JOIN coverage v ON v.group_id = a.group_id AND v.clade_id = p.clade_id
        LEFT JOIN nodes n ON n.tax_id = p.clade_id
        WHERE a.n_taxa >= 2""",
    "report": """
        SELECT a.group_id, a.ancestor_id, a.ancestor_name, a.n_taxa, a.n_sequences, a.status,
               coalesce((SELECT list(struct_pack(clade_id := p.clade_id, clade_name := p.clade_name,
                                                n_taxa_under := p.n_taxa_under) ORDER BY p.pos)
                         FROM panel p WHERE p.group_id = a.group_id), []) AS panel,
               coalesce((SELECT list(struct_pack(taxon_id := c.taxon_id, n_sequences := c.n_sequences)
                                     ORDER BY c.taxon_id)
                         FROM {comp} c WHERE c.group_id = a.group_id), []) AS composition
        FROM named a""",
}

_NEEDS: dict[str, list[str]] = {
    "toks": [],
    "labelled": ["toks"],
    "groups": ["labelled"],
    "members": ["groups"],
    "composition": ["members"],
    "filtered": ["composition"],
    "nodes": [],
    "conflicts": [],
    "steps": ["nodes"],
    "reach": ["steps"],
    "roots": ["steps"],
    "depths": ["reach", "roots"],
    "cyclic": ["reach"],
    "in_use": ["COMP", "nodes"],
    "lineage": ["in_use", "steps"],
    "coverage": ["COMP", "lineage"],
    "sizes": ["groups", "COMP"],
    "first_taxon": ["COMP"],
    "lca": ["sizes", "first_taxon", "coverage", "nodes"],
    "named": ["lca", "sizes", "nodes"],
    "panel": ["named", "coverage", "nodes"],
    "report": ["named", "panel", "COMP"],
}


def cte_list(*steps: str, filtered: bool = False) -> list[str]:
    """The named steps and everything they read, as ``name AS (...)`` texts.

    ``filtered`` makes every step that reads the composition read it after
    lone outlier taxa are dropped. Recursive steps need ``WITH RECURSIVE``.
    """
    comp = "filtered" if filtered else "composition"
    order: list[str] = []

    def visit(step: str) -> None:
        step = comp if step == "COMP" else step
        if step in order:
            return
        for dep in _NEEDS[step]:
            visit(dep)
        order.append(step)

    for s in steps:
        visit(s)
    ctes = []
    for name in order:
        body = _STEPS[name].replace("{comp}", comp)
        head = f"{name}(taxon_id, ancestor_id, distance)" if name == "lineage" else name
        if name == "reach":
            head = "reach(tax_id, ancestor_id)"
        ctes.append(f"{head} AS ({body}\n)")
    return ctes


def with_steps(final_select: str, *steps: str, filtered: bool = False) -> str:
    """``final_select`` preceded by the named steps and everything they read."""
    return "WITH RECURSIVE " + ",\n".join(cte_list(*steps, filtered=filtered)) + "\n" + final_select


READ_GROUPS_SQL = with_steps("SELECT * FROM groups", "groups")
GROUP_LINE_PROBLEMS_SQL = with_steps(
    """
    SELECT line_no, 'blank' AS problem, CAST(1 AS BIGINT) AS n_affected FROM toks WHERE len(t) = 0
    UNION ALL
    SELECT line_no, 'repeated_label', 1 FROM labelled
    WHERE group_id IN (SELECT group_id FROM labelled GROUP BY group_id HAVING count(*) > 1)
    UNION ALL
    SELECT line_no, 'label_only', 1 FROM labelled WHERE len(members) = 0
    UNION ALL
    SELECT line_no, 'malformed_token', n FROM (
      SELECT line_no, CAST(len(list_filter(members, lambda x: NOT regexp_matches(x, '[0-9]+[|].'))) AS BIGINT) AS n
      FROM labelled) m WHERE n > 0
    """,
    "labelled",
)
GROUP_MEMBERS_SQL = with_steps("SELECT * FROM members", "members")
GROUP_COMPOSITION_SQL = with_steps("SELECT * FROM composition", "composition")
DROP_OUTLIER_TAXA_SQL = with_steps("SELECT * FROM filtered", "filtered")
GROUP_SIZES_SQL = with_steps("SELECT * FROM sizes", "sizes")
TOP_GROUPS_BY_SIZE_SQL = with_steps(
    "SELECT CAST(row_number() OVER (ORDER BY n_sequences DESC, n_taxa DESC, group_id) AS INTEGER) AS rank, "
    "group_id, n_taxa, n_sequences FROM sizes ORDER BY n_sequences DESC, n_taxa DESC, group_id LIMIT 20",
    "sizes",
)
READ_TAXONOMY_SQL = with_steps("SELECT * FROM nodes", "nodes")
TAXONOMY_DEPTHS_SQL = with_steps("SELECT * FROM depths", "depths")
TAXONOMY_PROBLEMS_SQL = with_steps(
    """
    SELECT tax_id, 'conflicting_repeat' AS problem FROM conflicts
    UNION ALL SELECT tax_id, 'null_parent' FROM nodes WHERE parent_id IS NULL
    UNION ALL SELECT tax_id, 'missing_parent' FROM nodes
      WHERE parent_id IS NOT NULL AND parent_id <> tax_id AND parent_id NOT IN (SELECT tax_id FROM nodes)
    UNION ALL SELECT tax_id, 'cycle' FROM cyclic
    UNION ALL SELECT n.tax_id, 'detached' FROM nodes n
      WHERE n.tax_id NOT IN (SELECT tax_id FROM cyclic)
        AND NOT EXISTS (SELECT 1 FROM reach r WHERE r.tax_id = n.tax_id AND r.ancestor_id = 1)
    """,
    "conflicts",
    "nodes",
    "cyclic",
)
CLADE_SPECIES_COUNTS_SQL = with_steps(
    """
    SELECT n.tax_id, count(s.tax_id) AS n_species
    FROM nodes n LEFT JOIN (reach r JOIN nodes s ON s.tax_id = r.tax_id AND s.rank = 'species')
      ON r.ancestor_id = n.tax_id
    GROUP BY n.tax_id
    """,
    "reach",
)
TAXON_LINEAGE_SQL = with_steps("SELECT * FROM lineage", "lineage")
CLADE_COVERAGE_SQL = with_steps("SELECT * FROM coverage", "coverage")
LAST_COMMON_ANCESTOR_SQL = with_steps("SELECT * FROM lca", "lca")
NAMED_ANCESTORS_SQL = with_steps("SELECT * FROM named", "named")
CLADE_PANEL_SQL = with_steps("SELECT * FROM panel", "panel")
ANCESTOR_REPORT_SQL = with_steps("SELECT * FROM report", "report")
ANCESTOR_REPORT_FILTERED_SQL = with_steps("SELECT * FROM report", "report", filtered=True)

WRITE_ANCESTOR_REPORT_SQL = with_steps(
    """
    SELECT group_id,
      CASE
        WHEN n_taxa = 0 THEN group_id || chr(9) || 'Sum: 0'
        WHEN n_taxa = 1 THEN array_to_string([
            group_id,
            coalesce(CAST(composition[1].taxon_id AS VARCHAR), ''),
            coalesce(ancestor_name, ''),
            '1',
            coalesce(CAST(composition[1].taxon_id AS VARCHAR), ''),
            coalesce(CAST(composition[1].n_sequences AS VARCHAR), '')], chr(9))
        ELSE array_to_string(
            [group_id, coalesce(CAST(ancestor_id AS VARCHAR), ''), coalesce(ancestor_name, ''),
             CAST(n_taxa AS VARCHAR)]
            || flatten(list_transform(panel, lambda p: [coalesce(p.clade_name, ''),
                 CASE WHEN p.n_taxa_under = 0 THEN '' ELSE CAST(p.n_taxa_under AS VARCHAR) END]))
            || flatten(list_transform(composition, lambda c: [CAST(c.taxon_id AS VARCHAR),
                 CAST(c.n_sequences AS VARCHAR)]))
            || ['Sum: ' || CAST(n_sequences AS VARCHAR)], chr(9))
      END AS line
    FROM report
    """,
    "report",
)

CLADE_MARKER_GROUPS_SQL = with_steps(
    """
    SELECT * FROM (
      SELECT s.clade_id, n.tax_name AS clade_name, g.group_id, count(*) AS n_species,
             count(*) FILTER (c.n_sequences = 1) AS n_single, count(*) FILTER (c.n_sequences > 1) AS n_multiple,
             count(*) FILTER (c.n_sequences IS NULL) AS n_missing
      FROM (SELECT taxon_id, ancestor_id AS clade_id FROM lineage) s
      JOIN (SELECT DISTINCT group_id FROM composition) g ON true
      LEFT JOIN composition c ON c.group_id = g.group_id AND c.taxon_id = s.taxon_id
      JOIN nodes n ON n.tax_id = s.clade_id
      GROUP BY ALL) m
    WHERE n_species >= 4 AND n_single >= 0.9 * n_species
    """,
    "lineage",
)
GENE_GAIN_LOSS_SQL = with_steps(
    """
    , present AS (
      SELECT DISTINCT v.group_id, v.clade_id, a.ancestor_id FROM coverage v
      JOIN lca a ON a.group_id = v.group_id AND a.status = 'ok'
      JOIN reach r ON r.tax_id = v.clade_id AND r.ancestor_id = a.ancestor_id)
    SELECT n.tax_id AS clade_id, n.tax_name AS clade_name,
           (SELECT count(*) FROM lineage l WHERE l.ancestor_id = n.tax_id) AS n_species,
           (SELECT count(*) FROM present p WHERE p.clade_id = n.tax_id) AS n_present,
           (SELECT count(*) FROM present p WHERE p.clade_id = n.tax_id AND p.ancestor_id = n.tax_id) AS n_gained,
           (SELECT count(*) FROM present p JOIN steps s ON s.parent_id = p.clade_id
            WHERE s.tax_id = n.tax_id AND NOT EXISTS (
              SELECT 1 FROM present q WHERE q.group_id = p.group_id AND q.clade_id = n.tax_id)) AS n_lost
    FROM nodes n WHERE n.tax_id IN (SELECT ancestor_id FROM lineage)
    """,
    "lca",
    "reach",
)
# Leaves out each species in turn and looks for the nearest clade that holds all others.
ANCESTOR_RAISING_SPECIES_SQL = with_steps(
    """
    SELECT s.*, CAST((SELECT count(*) FROM reach r WHERE r.tax_id = s.ancestor_without)
                     - (SELECT count(*) FROM reach r WHERE r.tax_id = s.ancestor_id) AS INTEGER) AS n_levels
    FROM (
      SELECT a.group_id, c.taxon_id, c.n_sequences, a.ancestor_id,
             (SELECT arg_min(l.ancestor_id, l.distance) FROM lineage l
              WHERE l.taxon_id = (SELECT min(o.taxon_id) FROM composition o
                                  WHERE o.group_id = c.group_id AND o.taxon_id <> c.taxon_id)
                AND NOT EXISTS (
                  SELECT 1 FROM composition o WHERE o.group_id = c.group_id AND o.taxon_id <> c.taxon_id
                    AND NOT EXISTS (SELECT 1 FROM lineage k
                                    WHERE k.taxon_id = o.taxon_id AND k.ancestor_id = l.ancestor_id)))
               AS ancestor_without
      FROM named a JOIN composition c ON c.group_id = a.group_id
      WHERE a.status = 'ok' AND a.n_taxa >= 3) s
    WHERE ancestor_without <> ancestor_id
    """,
    "named",
    "reach",
)
