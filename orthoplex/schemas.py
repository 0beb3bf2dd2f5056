"""Declared schemas, analysis cutoffs and the default clade panels.

Every reader in the library applies one of these schemas instead of inferring
types, so a column that changes type upstream fails loudly instead of silently
changing comparisons (sequence ids compare as binary text, taxa as numbers).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

HITS_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("subject_id", T.StringType()),
        T.StructField("query_taxon_id", T.LongType()),
        T.StructField("subject_taxon_id", T.LongType()),
        T.StructField("evalue_mant", T.DoubleType()),
        T.StructField("evalue_exp", T.IntegerType()),
        T.StructField("percent_identity", T.DoubleType()),
        T.StructField("percent_match", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)
HIT_COLUMNS = [f.name for f in HITS_SCHEMA.fields]

# The eight positional columns of a headerless tab-separated hit file, as a
# similarity search writes them.
HITS_TSV_SCHEMA = T.StructType(HITS_SCHEMA.fields[:8])

SEARCH_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("query_taxon_id", T.LongType()),
        T.StructField("program_version", T.StringType()),
        T.StructField("database_label", T.StringType()),
        T.StructField("max_evalue_exp", T.IntegerType()),
        T.StructField("n_queries", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("tax_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("rank", T.StringType()),
        T.StructField("tax_name", T.StringType()),
    ]
)

GROUP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CURATED_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("sequence_id_a", T.StringType()),
        T.StructField("sequence_id_b", T.StringType()),
        T.StructField("is_ortholog", T.BooleanType()),
        T.StructField("evidence", T.StringType()),
        T.StructField("curated_at", T.TimestampType()),
    ]
)

CLADE_PANELS_SCHEMA = T.StructType(
    [
        T.StructField("ancestor_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("clade_id", T.LongType()),
    ]
)

# Stacked pair tables: one row layout shared by all four kinds.
PAIR_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("sequence_id_a", T.StringType()),
        T.StructField("sequence_id_b", T.StringType()),
        T.StructField("taxon_id_a", T.LongType()),
        T.StructField("taxon_id_b", T.LongType()),
        T.StructField("evalue_exp", T.IntegerType()),
        T.StructField("evalue_mant", T.DoubleType()),
        T.StructField("unnormalized_score", T.DoubleType()),
        T.StructField("normalized_score", T.DoubleType()),
    ]
)
PAIR_ROW_COLUMNS = [f.name for f in PAIR_ROWS_SCHEMA.fields]

ORTHOLOG = "ortholog"
BETTER_HIT = "betterhit"
INPARALOG = "inparalog"
COORTHOLOG = "coortholog"
PAIR_KINDS = (ORTHOLOG, INPARALOG, COORTHOLOG)


@dataclass(frozen=True)
class Cutoffs:
    """Thresholds of pair inference.

    E-values are (mantissa, exponent) pairs; the significance gate looks only
    at the exponent. The three near-zero mantissa cutoffs are strict: below
    them a mantissa is treated as zero, so scoring uses exponents only.
    """

    max_evalue_exp: int = -5
    min_percent_match: float = 50.0
    best_hit_zero_mant: float = 0.01
    better_hit_zero_mant: float = 0.001
    pair_score_zero_mant: float = 0.01
    coortholog_score_zero_mant: float = 0.00001


DEFAULT_CUTOFFS = Cutoffs()

# Default clade panels: for each ancestor clade (NCBI taxonomy ids), the
# subclades whose coverage the ancestor report lists, in output order.
# 33213 Bilateria, 33154 Opisthokonta, 6072 Eumetazoa, 33208 Metazoa.
DEFAULT_PANELS = {
    33213: [33511, 1206794, 1206795],
    33154: [4751, 33208, 10226, 6040, 33213, 33511, 1206794, 1206795, 6073, 10197],
    6072: [33213, 33511, 1206794, 1206795, 6073, 10197],
    33208: [10226, 6040, 33213, 33511, 1206794, 1206795, 6073, 10197],
}
