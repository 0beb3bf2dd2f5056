"""E-value expressions.

An e-value is kept as (mantissa, exponent) and never multiplied out: a product
can underflow to 0 and would change which hits tie. Order is exponent first,
then mantissa; smaller is better.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orthoplex.schemas import Cutoffs


def evalue_key(exp: str = "evalue_exp", mant: str = "evalue_mant") -> Column:
    """A struct that orders like the e-value, for ``min``/``max`` and equality."""
    return F.struct(F.col(exp).alias("evalue_exp"), F.col(mant).alias("evalue_mant"))


def is_zero_evalue(mant: str = "evalue_mant", exp: str = "evalue_exp") -> Column:
    """True for the (0, 0) encoding of an e-value of zero."""
    return (F.col(mant) == 0) & (F.col(exp) == 0)


def is_significant(cutoffs: Cutoffs, exp: str = "evalue_exp", match: str = "percent_match") -> Column:
    """The exponent gate and the coverage gate, both inclusive."""
    return (F.col(exp) <= F.lit(cutoffs.max_evalue_exp)) & (
        F.col(match) >= F.lit(cutoffs.min_percent_match)
    )


def pair_score(m1: Column, x1: Column, m2: Column, x2: Column, zero_mant: float) -> Column:
    """Symmetric score of a pair of hits: the mean of -log10 of both e-values.

    When either mantissa is below ``zero_mant`` it is treated as zero and only
    the exponents count, which also keeps ``log10`` away from 0.
    """
    x_sum = x1.cast("double") + x2.cast("double")
    return (
        F.when((m1 < F.lit(zero_mant)) | (m2 < F.lit(zero_mant)), -x_sum / F.lit(2.0))
        .otherwise(-(F.log10(m1 * m2) + x_sum) / F.lit(2.0))
    )
