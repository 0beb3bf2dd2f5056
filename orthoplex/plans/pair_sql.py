"""Pair inference written as plain SQL over the ``hits`` table (DuckDB dialect).

These statements restate what the pair jobs compute in a second, independent
form: rank windows and ``EXISTS`` tests where the DataFrame code uses
aggregates and joins. Tests run both over the same tables and compare rows.
Each statement reads a table named ``hits`` with the declared hit columns.
"""

from __future__ import annotations

# Named steps; each is the body of a common table expression.
_STEPS: dict[str, str] = {
    "valid": """
        SELECT query_id, subject_id, query_taxon_id, subject_taxon_id, evalue_mant, evalue_exp,
               percent_identity, percent_match, run_id, reported_at
        FROM {source}
        WHERE query_id IS NOT NULL AND subject_id IS NOT NULL AND evalue_exp IS NOT NULL
          AND evalue_mant >= 0 AND percent_match >= 0 AND percent_match <= 100
          AND TRY_CAST(regexp_extract(query_id, '^([0-9]+)[|]', 1) AS BIGINT) = query_taxon_id
          AND TRY_CAST(regexp_extract(subject_id, '^([0-9]+)[|]', 1) AS BIGINT) = subject_taxon_id""",
    "zero_base": """
        SELECT min(evalue_exp) AS m FROM valid WHERE evalue_mant <> 0""",
    "repaired": """
        SELECT v.query_id, v.subject_id, v.query_taxon_id, v.subject_taxon_id, v.evalue_mant,
               CAST(CASE WHEN v.evalue_mant = 0 AND v.evalue_exp = 0 AND z.m IS NOT NULL
                         THEN z.m - 1 ELSE v.evalue_exp END AS INTEGER) AS evalue_exp,
               v.percent_identity, v.percent_match, v.run_id, v.reported_at
        FROM valid v, zero_base z""",
    "ranked": """
        SELECT *, rank() OVER (PARTITION BY query_id, subject_taxon_id
                               ORDER BY evalue_exp, evalue_mant) AS r
        FROM repaired WHERE query_taxon_id <> subject_taxon_id""",
    "best_score": """
        SELECT DISTINCT query_id, subject_taxon_id, evalue_exp, evalue_mant FROM ranked WHERE r = 1""",
    "best": """
        SELECT query_id, subject_id, query_taxon_id, subject_taxon_id, evalue_exp, evalue_mant
        FROM ranked
        WHERE evalue_exp <= -5 AND percent_match >= 50 AND (evalue_mant < 0.01 OR r = 1)""",
    "rbh": """
        SELECT x.query_id AS sequence_id_a, x.subject_id AS sequence_id_b,
               x.query_taxon_id AS taxon_id_a, x.subject_taxon_id AS taxon_id_b,
               CASE WHEN x.evalue_mant < 0.01 OR y.evalue_mant < 0.01
                    THEN -(x.evalue_exp + y.evalue_exp) / 2.0
                    ELSE -(log10(x.evalue_mant * y.evalue_mant) + x.evalue_exp + y.evalue_exp) / 2.0
               END AS unnormalized_score
        FROM best x JOIN best y ON x.subject_id = y.query_id AND y.subject_id = x.query_id
        WHERE x.query_id < x.subject_id""",
    "orth_avg": """
        SELECT least(taxon_id_a, taxon_id_b) AS smaller_tax_id,
               greatest(taxon_id_a, taxon_id_b) AS bigger_tax_id,
               avg(unnormalized_score) AS avg_score
        FROM rbh GROUP BY 1, 2""",
    "orth": """
        SELECT p.sequence_id_a, p.sequence_id_b, p.taxon_id_a, p.taxon_id_b, p.unnormalized_score,
               CASE WHEN a.avg_score = 0 THEN NULL
                    ELSE p.unnormalized_score / a.avg_score END AS normalized_score
        FROM rbh p JOIN orth_avg a
          ON a.smaller_tax_id = least(p.taxon_id_a, p.taxon_id_b)
         AND a.bigger_tax_id = greatest(p.taxon_id_a, p.taxon_id_b)""",
    "best_inter": """
        SELECT query_id, evalue_exp, min(evalue_mant) AS evalue_mant
        FROM repaired h
        WHERE query_taxon_id <> subject_taxon_id
          AND evalue_exp = (SELECT min(evalue_exp) FROM repaired g
                            WHERE g.query_id = h.query_id AND g.query_taxon_id <> g.subject_taxon_id)
        GROUP BY query_id, evalue_exp""",
    "lonely": """
        SELECT DISTINCT query_id FROM valid v
        WHERE NOT EXISTS (SELECT 1 FROM valid w
                          WHERE w.query_id = v.query_id AND w.query_taxon_id <> w.subject_taxon_id)""",
    "better": """
        SELECT DISTINCT h.query_id, h.subject_id, h.query_taxon_id AS taxon_id, h.evalue_exp, h.evalue_mant
        FROM repaired h LEFT JOIN best_inter b ON b.query_id = h.query_id
        WHERE h.query_taxon_id = h.subject_taxon_id AND h.evalue_exp <= -5 AND h.percent_match >= 50
          AND ((b.query_id IS NOT NULL AND h.query_id <> h.subject_id
                AND (h.evalue_mant < 0.001 OR h.evalue_exp < b.evalue_exp
                     OR (h.evalue_exp = b.evalue_exp AND h.evalue_mant <= b.evalue_mant)))
               OR h.query_id IN (SELECT query_id FROM lonely))""",
    "rbeh": """
        SELECT x.query_id AS sequence_id_a, x.subject_id AS sequence_id_b, x.taxon_id,
               CASE WHEN x.evalue_mant < 0.01 OR y.evalue_mant < 0.01
                    THEN -(x.evalue_exp + y.evalue_exp) / 2.0
                    ELSE -(log10(x.evalue_mant * y.evalue_mant) + x.evalue_exp + y.evalue_exp) / 2.0
               END AS unnormalized_score
        FROM better x JOIN better y ON x.subject_id = y.query_id AND y.subject_id = x.query_id
        WHERE x.query_id < x.subject_id""",
    "orth_ids": """
        SELECT sequence_id_a AS sequence_id FROM orth UNION SELECT sequence_id_b FROM orth""",
    "in_all_avg": """
        SELECT taxon_id, avg(unnormalized_score) AS average FROM rbeh GROUP BY taxon_id""",
    "in_anchored_avg": """
        SELECT taxon_id, avg(unnormalized_score) AS average FROM rbeh p
        WHERE EXISTS (SELECT 1 FROM orth_ids o WHERE o.sequence_id = p.sequence_id_a)
           OR EXISTS (SELECT 1 FROM orth_ids o WHERE o.sequence_id = p.sequence_id_b)
        GROUP BY taxon_id""",
    "in_avg": """
        SELECT t.taxon_id, coalesce(a.average, t.average) AS avg_score
        FROM in_all_avg t LEFT JOIN in_anchored_avg a ON a.taxon_id = t.taxon_id""",
    "inpara": """
        SELECT p.sequence_id_a, p.sequence_id_b, p.taxon_id, p.unnormalized_score,
               CASE WHEN a.avg_score = 0 THEN NULL ELSE p.unnormalized_score / a.avg_score END
                 AS normalized_score
        FROM rbeh p JOIN in_avg a ON a.taxon_id = p.taxon_id""",
    "sym": """
        SELECT DISTINCT 'inparalog' AS kind, sequence_id_a AS from_id, sequence_id_b AS to_id FROM inpara
        UNION SELECT 'inparalog', sequence_id_b, sequence_id_a FROM inpara
        UNION SELECT 'ortholog', sequence_id_a, sequence_id_b FROM orth
        UNION SELECT 'ortholog', sequence_id_b, sequence_id_a FROM orth""",
    "two_hop": """
        SELECT DISTINCT i.from_id AS sequence_id_a, o.to_id AS sequence_id_b
        FROM sym i JOIN sym o ON o.from_id = i.to_id
        WHERE i.kind = 'inparalog' AND o.kind = 'ortholog'""",
    "three_hop": """
        SELECT DISTINCT i.from_id AS sequence_id_a, j.to_id AS sequence_id_b
        FROM sym i JOIN sym o ON o.from_id = i.to_id JOIN sym j ON j.from_id = o.to_id
        WHERE i.kind = 'inparalog' AND o.kind = 'ortholog' AND j.kind = 'inparalog'""",
    "candidates": """
        SELECT DISTINCT least(sequence_id_a, sequence_id_b) AS sequence_id_a,
                        greatest(sequence_id_a, sequence_id_b) AS sequence_id_b
        FROM (SELECT * FROM two_hop UNION ALL SELECT * FROM three_hop) p""",
    "non_orth": """
        SELECT c.sequence_id_a, c.sequence_id_b FROM candidates c
        WHERE NOT EXISTS (SELECT 1 FROM orth o
                          WHERE o.sequence_id_a = c.sequence_id_a AND o.sequence_id_b = c.sequence_id_b)""",
    "sig": """
        SELECT * FROM repaired WHERE evalue_exp <= -5 AND percent_match >= 50""",
    "co_scored": """
        SELECT c.sequence_id_a, c.sequence_id_b, x.query_taxon_id AS taxon_id_a,
               x.subject_taxon_id AS taxon_id_b,
               CASE WHEN x.evalue_mant < 0.00001 OR y.evalue_mant < 0.00001
                    THEN -(x.evalue_exp + y.evalue_exp) / 2.0
                    ELSE -(log10(x.evalue_mant * y.evalue_mant) + x.evalue_exp + y.evalue_exp) / 2.0
               END AS unnormalized_score
        FROM non_orth c
        JOIN sig x ON x.query_id = c.sequence_id_a AND x.subject_id = c.sequence_id_b
        JOIN sig y ON y.query_id = c.sequence_id_b AND y.subject_id = c.sequence_id_a""",
    "co_avg": """
        SELECT least(taxon_id_a, taxon_id_b) AS smaller_tax_id,
               greatest(taxon_id_a, taxon_id_b) AS bigger_tax_id,
               avg(unnormalized_score) AS avg_score
        FROM co_scored GROUP BY 1, 2""",
    "coorth": """
        SELECT p.sequence_id_a, p.sequence_id_b, p.taxon_id_a, p.taxon_id_b, p.unnormalized_score,
               CASE WHEN a.avg_score = 0 THEN NULL
                    ELSE p.unnormalized_score / a.avg_score END AS normalized_score
        FROM co_scored p JOIN co_avg a
          ON a.smaller_tax_id = least(p.taxon_id_a, p.taxon_id_b)
         AND a.bigger_tax_id = greatest(p.taxon_id_a, p.taxon_id_b)""",
    "pair_rows": """
        SELECT 'ortholog' AS kind, sequence_id_a, sequence_id_b, taxon_id_a, taxon_id_b,
               CAST(NULL AS INTEGER) AS evalue_exp, CAST(NULL AS DOUBLE) AS evalue_mant,
               unnormalized_score, normalized_score FROM orth
        UNION ALL
        SELECT 'betterhit', query_id, subject_id, taxon_id, taxon_id, evalue_exp, evalue_mant,
               NULL, NULL FROM better
        UNION ALL
        SELECT 'inparalog', sequence_id_a, sequence_id_b, taxon_id, taxon_id, NULL, NULL,
               unnormalized_score, normalized_score FROM inpara
        UNION ALL
        SELECT 'coortholog', sequence_id_a, sequence_id_b, taxon_id_a, taxon_id_b, NULL, NULL,
               unnormalized_score, normalized_score FROM coorth""",
}

# Which earlier steps each step reads.
_NEEDS: dict[str, list[str]] = {
    "valid": [],
    "zero_base": ["valid"],
    "repaired": ["valid", "zero_base"],
    "ranked": ["repaired"],
    "best_score": ["ranked"],
    "best": ["ranked"],
    "rbh": ["best"],
    "orth_avg": ["rbh"],
    "orth": ["rbh", "orth_avg"],
    "best_inter": ["repaired"],
    "lonely": ["valid"],
    "better": ["repaired", "best_inter", "lonely"],
    "rbeh": ["better"],
    "orth_ids": ["orth"],
    "in_all_avg": ["rbeh"],
    "in_anchored_avg": ["rbeh", "orth_ids"],
    "in_avg": ["in_all_avg", "in_anchored_avg"],
    "inpara": ["rbeh", "in_avg"],
    "sym": ["inpara", "orth"],
    "two_hop": ["sym"],
    "three_hop": ["sym"],
    "candidates": ["two_hop", "three_hop"],
    "non_orth": ["candidates", "orth"],
    "sig": ["repaired"],
    "co_scored": ["non_orth", "sig"],
    "co_avg": ["co_scored"],
    "coorth": ["co_scored", "co_avg"],
    "pair_rows": ["orth", "better", "inpara", "coorth"],
}


def _order(targets: list[str]) -> list[str]:
    seen: list[str] = []

    def visit(step: str) -> None:
        if step in seen:
            return
        for dep in _NEEDS[step]:
            visit(dep)
        seen.append(step)

    for t in targets:
        visit(t)
    return seen


def cte_list(*steps: str, source: str = "hits") -> list[str]:
    """The named steps and everything they read, as ``name AS (...)`` texts.

    ``source`` names the table or earlier step that holds the raw hits.
    """
    return [f"{name} AS ({_STEPS[name].replace('{source}', source)}\n)" for name in _order(list(steps))]


def with_steps(final_select: str, *steps: str, source: str = "hits") -> str:
    """``final_select`` preceded by the named steps and everything they read."""
    ctes = ",\n".join(cte_list(*steps, source=source))
    return f"WITH {ctes}\n{final_select}" if ctes else final_select


READ_HITS_SQL = with_steps("SELECT * FROM valid", "valid")

INVALID_HITS_SQL = """
SELECT reason, query_id, subject_id, query_taxon_id, subject_taxon_id, evalue_mant, evalue_exp,
       percent_match, run_id
FROM (
  SELECT *, CASE
    WHEN query_id IS NULL THEN 'null_query_id'
    WHEN subject_id IS NULL THEN 'null_subject_id'
    WHEN evalue_exp IS NULL THEN 'null_evalue_exp'
    WHEN evalue_mant IS NULL OR evalue_mant < 0 THEN 'negative_mantissa'
    WHEN percent_match IS NULL OR percent_match < 0 OR percent_match > 100 THEN 'bad_percent_match'
    WHEN coalesce(TRY_CAST(regexp_extract(query_id, '^([0-9]+)[|]', 1) AS BIGINT) = query_taxon_id
                  AND TRY_CAST(regexp_extract(subject_id, '^([0-9]+)[|]', 1) AS BIGINT) = subject_taxon_id,
                  false) = false THEN 'taxon_mismatch'
  END AS reason
  FROM hits
) t WHERE reason IS NOT NULL
"""

MIN_NONZERO_EXPONENT_SQL = with_steps(
    "SELECT CAST(m AS INTEGER) AS min_evalue_exp FROM zero_base", "zero_base"
)
REPAIR_ZERO_EVALUES_SQL = with_steps("SELECT * FROM repaired", "repaired")
INTER_TAXON_HITS_SQL = with_steps(
    "SELECT query_id, subject_id, subject_taxon_id, evalue_mant, evalue_exp FROM repaired "
    "WHERE query_taxon_id <> subject_taxon_id",
    "repaired",
)
SIGNIFICANT_HITS_SQL = with_steps("SELECT * FROM sig", "sig")
BEST_QUERY_TAXON_SCORE_SQL = with_steps("SELECT * FROM best_score", "best_score")
BEST_INTER_TAXON_SCORE_SQL = with_steps("SELECT * FROM best_inter", "best_inter")
DISTINCT_QUERIES_SQL = with_steps("SELECT DISTINCT query_id FROM valid", "valid")
QUERIES_WITHOUT_FOREIGN_HIT_SQL = with_steps("SELECT query_id FROM lonely", "lonely")
BEST_HIT_RANKS_SQL = with_steps(
    "SELECT query_id, subject_id, subject_taxon_id, evalue_exp, evalue_mant, CAST(r AS BIGINT) AS hit_rank "
    "FROM ranked",
    "ranked",
)
BEST_HITS_SQL = with_steps("SELECT * FROM best", "best")
RECIPROCAL_BEST_HITS_SQL = with_steps("SELECT * FROM rbh", "rbh")
TAXON_PAIR_SCORES_SQL = with_steps(
    "SELECT least(taxon_id_a, taxon_id_b) AS smaller_tax_id, greatest(taxon_id_a, taxon_id_b) "
    "AS bigger_tax_id, unnormalized_score FROM rbh",
    "rbh",
)
ORTHOLOG_AVG_SCORE_SQL = with_steps("SELECT * FROM orth_avg", "orth_avg")
ORTHOLOGS_SQL = with_steps("SELECT * FROM orth", "orth")
BETTER_HITS_SQL = with_steps("SELECT * FROM better", "better")
RECIPROCAL_BETTER_HITS_SQL = with_steps("SELECT * FROM rbeh", "rbeh")
INPARALOG_TAXON_AVG_SQL = with_steps("SELECT * FROM in_all_avg", "in_all_avg")
ORTHOLOG_SEQUENCE_IDS_SQL = with_steps("SELECT * FROM orth_ids", "orth_ids")
ANCHORED_INPARALOG_AVG_SQL = with_steps("SELECT * FROM in_anchored_avg", "in_anchored_avg")
INPARALOG_AVG_SCORE_SQL = with_steps("SELECT * FROM in_avg", "in_avg")
INPARALOGS_SQL = with_steps("SELECT * FROM inpara", "inpara")
SYMMETRIC_EDGES_SQL = with_steps("SELECT * FROM sym", "sym")
TWO_HOP_PATHS_SQL = with_steps("SELECT * FROM two_hop", "two_hop")
THREE_HOP_PATHS_SQL = with_steps("SELECT * FROM three_hop", "three_hop")
COORTHOLOG_CANDIDATES_SQL = with_steps("SELECT * FROM candidates", "candidates")
NON_ORTHOLOG_CANDIDATES_SQL = with_steps("SELECT * FROM non_orth", "non_orth")
SCORED_COORTHOLOGS_SQL = with_steps("SELECT * FROM co_scored", "co_scored")
COORTHOLOG_AVG_SCORE_SQL = with_steps("SELECT * FROM co_avg", "co_avg")
COORTHOLOGS_SQL = with_steps("SELECT * FROM coorth", "coorth")
INFER_PAIRS_SQL = with_steps("SELECT * FROM pair_rows", "pair_rows")
