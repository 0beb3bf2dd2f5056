"""Summary jobs written as plain SQL (DuckDB dialect), built on the pair and group statements.

Tests run these over the same tables as the DataFrame jobs and compare rows.
"""

from __future__ import annotations

from orthoplex.plans import group_sql, pair_sql

CHOSEN_RUNS = """chosen_runs AS (
    SELECT query_taxon_id, run_id AS chosen_run_id FROM (
      SELECT query_taxon_id, run_id,
             row_number() OVER (PARTITION BY query_taxon_id
                                ORDER BY (status = 'finished') DESC,
                                         CASE WHEN status = 'finished' THEN finished_at ELSE started_at END
                                           DESC NULLS LAST,
                                         run_id DESC) AS rn
      FROM search_runs) r
    WHERE rn = 1
)"""

_CHOSEN_HITS = """chosen_hits AS (
    SELECT h.* FROM hits h
    WHERE NOT EXISTS (SELECT 1 FROM chosen_runs c WHERE c.query_taxon_id = h.query_taxon_id)
       OR h.run_id = (SELECT c.chosen_run_id FROM chosen_runs c WHERE c.query_taxon_id = h.query_taxon_id)
)"""


def _with(final_select: str, ctes: list[str]) -> str:
    seen: list[str] = []
    for c in ctes:
        if c not in seen:
            seen.append(c)
    return "WITH RECURSIVE " + ",\n".join(seen) + "\n" + final_select


PAIR_COUNTS_BY_TAXON_PAIR_SQL = pair_sql.with_steps(
    """
    SELECT kind, least(taxon_id_a, taxon_id_b) AS smaller_tax_id, greatest(taxon_id_a, taxon_id_b) AS bigger_tax_id,
           count(*) AS n_rows, count(DISTINCT (sequence_id_a, sequence_id_b)) AS n_pairs,
           avg(normalized_score) AS mean_normalized_score
    FROM pair_rows WHERE kind <> 'betterhit' GROUP BY 1, 2, 3
    """,
    "pair_rows",
)

PAIR_COUNT_ROLLUP_SQL = pair_sql.with_steps(
    """
    SELECT 'taxon' AS level, kind, taxon_id_a, count(*) AS n_rows FROM pair_rows
    WHERE kind <> 'betterhit' GROUP BY kind, taxon_id_a
    UNION ALL
    SELECT 'kind', kind, NULL, count(*) FROM pair_rows WHERE kind <> 'betterhit' GROUP BY kind
    UNION ALL
    SELECT 'all', NULL, NULL, count(*) FROM pair_rows WHERE kind <> 'betterhit'
    """,
    "pair_rows",
)

TAXON_HIT_SUMMARY_SQL = pair_sql.with_steps(
    """
    SELECT query_taxon_id, count(*) AS n_hits,
           count(*) FILTER (WHERE query_id = subject_id) AS n_self,
           count(*) FILTER (WHERE query_taxon_id = subject_taxon_id) AS n_same_taxon,
           count(*) FILTER (WHERE query_taxon_id <> subject_taxon_id) AS n_foreign,
           count(*) FILTER (WHERE evalue_mant = 0 AND evalue_exp = 0) AS n_zero,
           count(*) FILTER (WHERE evalue_exp <= -5 AND percent_match >= 50) AS n_significant,
           count(DISTINCT query_id) AS n_queries
    FROM valid GROUP BY query_taxon_id
    """,
    "valid",
)

SEQUENCES_WITHOUT_PAIRS_SQL = pair_sql.with_steps(
    """
    SELECT sequence_id, min(taxon_id) AS taxon_id FROM (
      SELECT query_id AS sequence_id, query_taxon_id AS taxon_id FROM valid
      UNION ALL SELECT subject_id, subject_taxon_id FROM valid) ids
    WHERE sequence_id NOT IN (SELECT sequence_id_a FROM pair_rows WHERE kind <> 'betterhit')
      AND sequence_id NOT IN (SELECT sequence_id_b FROM pair_rows WHERE kind <> 'betterhit')
    GROUP BY sequence_id
    """,
    "valid",
    "pair_rows",
)

GROUP_PAIR_SUPPORT_SQL = _with(
    """
    SELECT g.group_id, count(DISTINCT m.sequence_id) AS n_members,
           CAST(count(DISTINCT m.sequence_id) * (count(DISTINCT m.sequence_id) - 1) / 2 AS BIGINT) AS n_possible,
           coalesce((SELECT count(*) FROM (SELECT DISTINCT sequence_id_a, sequence_id_b FROM pair_rows
                                           WHERE kind <> 'betterhit') p
                     WHERE p.sequence_id_a IN (SELECT sequence_id FROM members x
                                               WHERE x.group_id = g.group_id AND x.taxon_id IS NOT NULL)
                       AND p.sequence_id_b IN (SELECT sequence_id FROM members x
                                               WHERE x.group_id = g.group_id AND x.taxon_id IS NOT NULL)), 0)
             AS n_supported
    FROM groups g LEFT JOIN members m ON m.group_id = g.group_id AND m.taxon_id IS NOT NULL
    GROUP BY g.group_id
    """,
    pair_sql.cte_list("pair_rows") + group_sql.cte_list("members"),
)

GROUP_PAIR_SUPPORT_BY_KIND_SQL = _with(
    """
    SELECT g.group_id, count(*) FILTER (p.kind = 'ortholog') AS n_ortholog,
           count(*) FILTER (p.kind = 'inparalog') AS n_inparalog,
           count(*) FILTER (p.kind = 'coortholog') AS n_coortholog
    FROM groups g
    LEFT JOIN (SELECT DISTINCT a.group_id, r.kind, r.sequence_id_a, r.sequence_id_b
               FROM pair_rows r
               JOIN members a ON a.sequence_id = r.sequence_id_a AND a.taxon_id IS NOT NULL
               JOIN members b ON b.sequence_id = r.sequence_id_b AND b.taxon_id IS NOT NULL
                             AND b.group_id = a.group_id) p
      ON p.group_id = g.group_id
    GROUP BY g.group_id
    """,
    pair_sql.cte_list("pair_rows") + group_sql.cte_list("members"),
)

GROUPS_PER_ANCESTOR_SQL = group_sql.with_steps(
    """
    SELECT ancestor_id, min(ancestor_name) AS ancestor_name, count(*) AS n_groups, sum(n_sequences) AS n_sequences
    FROM named WHERE n_taxa >= 2 AND status = 'ok' GROUP BY ancestor_id
    """,
    "named",
)

PHYLOSTRATA_PER_TAXON_SQL = group_sql.with_steps(
    """
    SELECT c.taxon_id, a.ancestor_id, count(*) AS n_groups, sum(c.n_sequences) AS n_sequences
    FROM composition c JOIN lca a ON a.group_id = c.group_id
    WHERE a.ancestor_id IS NOT NULL GROUP BY c.taxon_id, a.ancestor_id
    """,
    "lca",
)

LATEST_RUN_HITS_SQL = (
    "WITH "
    + ",\n".join([CHOSEN_RUNS, _CHOSEN_HITS] + pair_sql.cte_list("valid", source="chosen_hits"))
    + "\nSELECT * FROM valid"
)

INFER_PAIRS_LATEST_RUNS_SQL = (
    "WITH "
    + ",\n".join([CHOSEN_RUNS, _CHOSEN_HITS] + pair_sql.cte_list("pair_rows", source="chosen_hits"))
    + "\nSELECT * FROM pair_rows"
)

RUN_DUPLICATE_REPORT_SQL = f"""
WITH {CHOSEN_RUNS}
SELECT h.run_id, h.n_rows, d.n_distinct,
       EXISTS (SELECT 1 FROM search_runs s WHERE s.run_id = h.run_id) AS in_runs,
       coalesce((SELECT c.chosen_run_id = h.run_id FROM chosen_runs c
                 WHERE c.query_taxon_id = coalesce((SELECT s.query_taxon_id FROM search_runs s
                                                    WHERE s.run_id = h.run_id), h.hit_taxon)), true) AS chosen
FROM (SELECT run_id, count(*) AS n_rows, min(query_taxon_id) AS hit_taxon FROM hits GROUP BY run_id) h
JOIN (SELECT run_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM hits) GROUP BY run_id) d
  ON d.run_id IS NOT DISTINCT FROM h.run_id
"""

PAIR_GRAPH_COMPONENTS_SQL = _with(
    """
    SELECT v AS sequence_id, c AS component_id, count(*) OVER (PARTITION BY c) AS component_size
    FROM (SELECT v, min(u) AS c FROM reach_pairs GROUP BY v) comp
    """,
    pair_sql.cte_list("pair_rows")
    + [
        """pair_links AS (
    SELECT sequence_id_a AS s, sequence_id_b AS d FROM pair_rows WHERE kind <> 'betterhit'
    UNION SELECT sequence_id_b, sequence_id_a FROM pair_rows WHERE kind <> 'betterhit'
)""",
        """reach_pairs(v, u) AS (
    SELECT s, s FROM pair_links
    UNION
    SELECT r.v, e.d FROM reach_pairs r JOIN pair_links e ON e.s = r.u
)""",
    ],
)

ORTHOLOG_PAIR_LCA_SQL = _with(
    """
    SELECT p.smaller_tax_id, p.bigger_tax_id,
           (SELECT l1.anc FROM pair_lineage l1 JOIN pair_lineage l2 ON l2.anc = l1.anc
            WHERE l1.t = p.smaller_tax_id AND l2.t = p.bigger_tax_id
            ORDER BY l1.dist + l2.dist LIMIT 1) AS lca_id,
           p.n_orthologs, p.avg_score
    FROM (SELECT least(taxon_id_a, taxon_id_b) AS smaller_tax_id, greatest(taxon_id_a, taxon_id_b) AS bigger_tax_id,
                 count(*) AS n_orthologs, avg(unnormalized_score) AS avg_score
          FROM orth GROUP BY 1, 2) p
    """,
    pair_sql.cte_list("orth")
    + group_sql.cte_list("steps")
    + [
        """pair_lineage(t, anc, dist) AS (
    SELECT t, t, 0 FROM (SELECT taxon_id_a AS t FROM orth UNION SELECT taxon_id_b FROM orth) x
    WHERE t IN (SELECT tax_id FROM nodes)
    UNION ALL
    SELECT l.t, s.parent_id, l.dist + 1 FROM pair_lineage l JOIN steps s ON s.tax_id = l.anc WHERE l.dist < 1000
)"""
    ],
)

CURATED_LABEL_AGREEMENT_SQL = _with(
    """
    SELECT l.evidence,
           count(*) FILTER (WHERE p.a IS NOT NULL AND l.label) AS tp,
           count(*) FILTER (WHERE p.a IS NOT NULL AND NOT l.label) AS fp,
           count(*) FILTER (WHERE p.a IS NULL AND l.label) AS fn,
           count(*) FILTER (WHERE p.a IS NULL AND NOT l.label) AS tn
    FROM (SELECT least(sequence_id_a, sequence_id_b) AS a, greatest(sequence_id_a, sequence_id_b) AS b,
                 bool_and(is_ortholog) AS label, min(evidence) AS evidence
          FROM curated_pairs WHERE sequence_id_a <> sequence_id_b
          GROUP BY 1, 2 HAVING bool_and(is_ortholog) = bool_or(is_ortholog)) l
    LEFT JOIN (SELECT DISTINCT sequence_id_a AS a, sequence_id_b AS b FROM pair_rows
               WHERE kind IN ('ortholog', 'coortholog')) p ON p.a = l.a AND p.b = l.b
    GROUP BY l.evidence
    """,
    pair_sql.cte_list("pair_rows"),
)

STREAM_HIT_COUNTS_HOURLY_SQL = pair_sql.with_steps(
    """
    SELECT query_taxon_id, date_trunc('hour', reported_at) AS window_start, count(*) AS n_hits,
           count(*) FILTER (WHERE evalue_exp <= -5 AND percent_match >= 50) AS n_significant,
           count(*) FILTER (WHERE evalue_mant = 0 AND evalue_exp = 0) AS n_zero
    FROM valid GROUP BY 1, 2
    """,
    "valid",
)

STREAM_RUN_PROGRESS_SQL = """
SELECT h.run_id, count(*) AS n_rows, count(DISTINCT h.query_id) AS n_queries,
       min(h.reported_at) AS first_reported_at, max(h.reported_at) AS last_reported_at,
       (SELECT min(s.status) FROM search_runs s WHERE s.run_id = h.run_id) AS status
FROM hits h GROUP BY h.run_id
"""
