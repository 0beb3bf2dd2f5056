"""Jobs over search runs written as plain SQL (DuckDB dialect), in a second, independent form.

Tests run these over the same tables as the DataFrame jobs and compare rows.
"""

from __future__ import annotations

import re

from orthoplex.plans import pair_sql
from orthoplex.plans.summary_sql import CHOSEN_RUNS

HIT_COUNT_CUBE_SQL = pair_sql.with_steps(
    """
    SELECT CAST(grouping(q, s, significant) AS INTEGER) AS level, q AS query_taxon_id, s AS subject_taxon_id, significant,
           count(*) AS n_hits, count(DISTINCT query_id) AS n_queries
    FROM (
      SELECT query_taxon_id AS q, subject_taxon_id AS s, query_id,
             evalue_exp <= -5 AND percent_match >= 50 AS significant FROM repaired
      UNION ALL
      SELECT query_taxon_id, subject_taxon_id, query_id, NULL FROM hits
      WHERE NOT coalesce(query_id IS NOT NULL AND subject_id IS NOT NULL AND evalue_exp IS NOT NULL
                         AND evalue_mant >= 0 AND percent_match BETWEEN 0 AND 100
                         AND TRY_CAST(regexp_extract(query_id, '^([0-9]+)[|]', 1) AS BIGINT) = query_taxon_id
                         AND TRY_CAST(regexp_extract(subject_id, '^([0-9]+)[|]', 1) AS BIGINT) = subject_taxon_id, false)) h
    GROUP BY CUBE (q, s, significant)
    """,
    "repaired",
)

STALLED_RUNS_SQL = """
SELECT r.run_id, r.status, r.n_queries, h.n_seen, h.last_reported_at
FROM search_runs r
JOIN (SELECT run_id, count(DISTINCT query_id) AS n_seen, max(reported_at) AS last_reported_at FROM hits GROUP BY run_id) h
  ON h.run_id = r.run_id
WHERE h.last_reported_at < (SELECT max(reported_at) FROM hits) - INTERVAL 72 HOURS AND h.n_seen < r.n_queries
"""


def _run_at_curation(side: str) -> str:
    return f"""(SELECT r.run_id FROM search_runs r
                WHERE r.status = 'finished' AND r.finished_at <= l.curated_at
                  AND r.query_taxon_id = TRY_CAST(regexp_extract(l.sequence_id_{side}, '^([0-9]+)[|]', 1) AS BIGINT)
                ORDER BY r.finished_at DESC, r.run_id DESC LIMIT 1)"""


def _is_best(one: str, other: str) -> str:
    """Whether a significant hit is among the best of its query in its run and subject species."""
    return f"""CASE WHEN run_id_{one} IS NOT NULL THEN EXISTS (
        SELECT 1 FROM repaired h
        WHERE h.run_id = run_id_{one} AND h.query_id = sequence_id_{one} AND h.subject_id = sequence_id_{other}
          AND h.query_taxon_id <> h.subject_taxon_id AND h.evalue_exp <= -5 AND h.percent_match >= 50
          AND (h.evalue_mant < 0.01 OR NOT EXISTS (
               SELECT 1 FROM repaired b
               WHERE b.run_id = h.run_id AND b.query_id = h.query_id AND b.subject_taxon_id = h.subject_taxon_id
                 AND (b.evalue_exp, b.evalue_mant) < (h.evalue_exp, h.evalue_mant)))) END"""


LABEL_SUPPORT_AT_CURATION_SQL = pair_sql.with_steps(
    f"""
    SELECT pair_id, is_ortholog, run_id_a, run_id_b, best_ab, best_ba,
           CASE WHEN run_id_a IS NOT NULL AND run_id_b IS NOT NULL THEN is_ortholog = (best_ab AND best_ba) END AS agrees
    FROM (SELECT *, {_is_best("a", "b")} AS best_ab, {_is_best("b", "a")} AS best_ba
          FROM (SELECT l.*, {_run_at_curation("a")} AS run_id_a, {_run_at_curation("b")} AS run_id_b FROM curated_pairs l))
    """,
    "repaired",
)


def _pairs_of(hits: str, prefix: str) -> str:
    """Pair inference over a table of hits, with ``prefix`` before the names of its steps."""
    steps = pair_sql.cte_list("pair_rows", source=hits)
    names = "|".join(step.split(" AS (", 1)[0] for step in steps)
    return re.sub(rf"\b({names})\b(?!\.)", rf"{prefix}\1", ",\n".join(steps))


_CHANGE = """CASE WHEN b.kind IS NULL THEN 'gained' WHEN a.kind IS NULL THEN 'lost'
                  WHEN a.kind <> b.kind OR abs(a.score - b.score) > 0.000001 THEN 'changed' ELSE 'kept' END"""


def _greatest(rows: str) -> str:
    return f"""(SELECT sequence_id_a, sequence_id_b, max(kind) AS kind, max(unnormalized_score) AS score
               FROM {rows} WHERE kind <> 'betterhit' GROUP BY ALL)"""


RERUN_PAIR_CHANGES_SQL = f"""
WITH {", ".join(pair_sql.cte_list("repaired"))}, {CHOSEN_RUNS},
previous AS (
  SELECT query_taxon_id, run_id FROM search_runs s
  WHERE status = 'finished' AND finished_at IS NOT NULL AND run_id NOT IN (SELECT chosen_run_id FROM chosen_runs)
  QUALIFY row_number() OVER (PARTITION BY query_taxon_id ORDER BY finished_at DESC, run_id DESC) = 1),
used AS (
  SELECT c.query_taxon_id, c.chosen_run_id AS later, coalesce(p.run_id, c.chosen_run_id) AS earlier
  FROM chosen_runs c LEFT JOIN previous p USING (query_taxon_id)),
hits_after AS (SELECT h.* FROM repaired h LEFT JOIN used u USING (query_taxon_id) WHERE u.later IS NULL OR h.run_id = u.later),
hits_before AS (SELECT h.* FROM repaired h LEFT JOIN used u USING (query_taxon_id) WHERE u.earlier IS NULL OR h.run_id = u.earlier),
{_pairs_of("hits_after", "later_")},
{_pairs_of("hits_before", "earlier_")}
SELECT sequence_id_a, sequence_id_b, {_CHANGE} AS change, b.kind AS kind_before, a.kind AS kind_after,
       b.score AS score_before, a.score AS score_after
FROM {_greatest("earlier_pair_rows")} b FULL JOIN {_greatest("later_pair_rows")} a USING (sequence_id_a, sequence_id_b)
"""
