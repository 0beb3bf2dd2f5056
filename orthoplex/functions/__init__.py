"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from orthoplex.functions.evalue import (
    evalue_key,
    is_significant,
    is_zero_evalue,
    pair_score,
)
from orthoplex.functions.ids import id_taxon_prefix, member_taxon, split_tokens

__all__ = [
    "evalue_key",
    "is_significant",
    "is_zero_evalue",
    "pair_score",
    "id_taxon_prefix",
    "member_taxon",
    "split_tokens",
]
