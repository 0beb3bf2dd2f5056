"""Jobs over relatives outside the groups written as plain SQL (DuckDB dialect), in a second form.

Here the ancestor of an enlarged set of species is found anew from all of them: it is the
deepest node that every one of them reaches. Tests compare the rows with those of the DataFrame jobs.
"""

from __future__ import annotations

from orthoplex.plans import group_sql, pair_sql

_OWN = "own AS (SELECT DISTINCT group_id, sequence_id FROM members WHERE taxon_id IS NOT NULL)"

# ``species`` holds (item, taxon_id); an item of one species is its own ancestor, even if unknown.
_ANCESTOR_OF_SPECIES = """
    counted AS (SELECT item, count(*) AS n, min(taxon_id) AS one FROM species GROUP BY item),
    shared AS (SELECT s.item, r.ancestor_id, count(*) AS n FROM species s JOIN reach r ON r.tax_id = s.taxon_id GROUP BY ALL),
    joint AS (SELECT c.item, CASE WHEN c.n = 1 THEN c.one ELSE
                (SELECT arg_max(s.ancestor_id, d.depth) FROM shared s JOIN depths d ON d.tax_id = s.ancestor_id
                 WHERE s.item = c.item AND s.n = c.n) END AS ancestor_id FROM counted c)"""


def _with_steps(*steps: str) -> str:
    given = group_sql.cte_list("named", "members", "reach", "depths") + pair_sql.cte_list("sig")
    return "WITH RECURSIVE " + ",\n".join([*given, _OWN, *steps])


PLACE_UNGROUPED_SEQUENCES_SQL = _with_steps(
    """offers AS (
      SELECT h.query_id, h.query_taxon_id, o.group_id, h.subject_id,
             row_number() OVER (PARTITION BY h.query_id ORDER BY evalue_exp, evalue_mant, o.group_id, h.subject_id) AS place
      FROM sig h JOIN own o ON o.sequence_id = h.subject_id
      WHERE h.query_id NOT IN (SELECT sequence_id FROM own))""",
    """species AS (
      SELECT o.query_id AS item, c.taxon_id FROM offers o JOIN composition c ON c.group_id = o.group_id WHERE o.place = 1
      UNION SELECT query_id, query_taxon_id FROM offers)""",
    _ANCESTOR_OF_SPECIES,
) + """
    SELECT v.query_id AS sequence_id, v.query_taxon_id AS taxon_id, o.group_id, o.subject_id,
           CASE WHEN o.group_id IS NOT NULL
                THEN a.ancestor_id IS NOT NULL AND j.ancestor_id IS DISTINCT FROM a.ancestor_id END AS moves_ancestor
    FROM (SELECT DISTINCT query_id, query_taxon_id FROM valid WHERE query_id NOT IN (SELECT sequence_id FROM own)) v
    LEFT JOIN offers o ON o.query_id = v.query_id AND o.place = 1
    LEFT JOIN lca a ON a.group_id = o.group_id
    LEFT JOIN joint j ON j.item = v.query_id"""

CLADE_SPECIFIC_GROUPS_SQL = _with_steps(
    """touching AS (
      SELECT o.group_id, h.subject_taxon_id AS taxon_id FROM sig h JOIN own o ON o.sequence_id = h.query_id
      UNION SELECT o.group_id, h.query_taxon_id FROM sig h JOIN own o ON o.sequence_id = h.subject_id)""",
    """outside AS (
      SELECT t.group_id, t.taxon_id FROM touching t JOIN named a ON a.group_id = t.group_id
      WHERE t.taxon_id IN (SELECT tax_id FROM nodes)
        AND NOT EXISTS (SELECT 1 FROM reach r WHERE r.tax_id = t.taxon_id AND r.ancestor_id = a.ancestor_id))""",
    "species AS (SELECT group_id AS item, taxon_id FROM composition UNION SELECT group_id, taxon_id FROM outside)",
    _ANCESTOR_OF_SPECIES,
) + """
    SELECT a.group_id, a.ancestor_id, a.ancestor_name, a.n_taxa,
           (SELECT count(*) FROM outside o WHERE o.group_id = a.group_id) AS n_outside, j.ancestor_id AS wider_ancestor_id
    FROM named a JOIN joint j ON j.item = a.group_id WHERE a.status = 'ok'"""
