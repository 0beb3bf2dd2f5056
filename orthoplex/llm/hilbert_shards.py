"""Shards cut from a Hilbert curve over several metadata columns.

Each metadata column is quantised to a few levels of about equal row counts. The
levels are coordinates of a cell, and the cell's place on a Hilbert curve orders the
rows. Neighbours on the curve are neighbours in every dimension, so a shard, which is
one run of the curve, covers a narrow range of each column, and a reader that filters on
any of them skips most files by their minimum and maximum. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orthoplex.llm.common import load, running_total

SHARDS = 16
DIMENSIONS = ("source", "lang", "n_chars")
LEVEL_BITS = 4


def curve_steps(dims: int) -> list[int]:
    """Transition table of the Hilbert curve in ``dims`` dimensions.

    A state is the entry corner and main direction of a sub-cube. Entry
    ``state << dims | corner`` holds ``next state << dims | place``: the place of that
    corner along the curve inside the sub-cube, and the state of the smaller cube there.
    """
    size, mask = 1 << dims, (1 << dims) - 1

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & mask

    place_of = {gray(i): i for i in range(size)}
    steps = []
    for state in range(size * dims):
        entry, direction = divmod(state, dims)
        for corner in range(size):
            place = place_of[turn(corner ^ entry, -(direction + 1))]
            first = gray((place - 1) // 2 * 2) if place else 0
            odd = place if place % 2 else max(place - 1, 0)
            along = ((odd + 1) & ~odd).bit_length() - 1 if place else 0  # trailing ones of odd
            new_entry = entry ^ turn(first, direction + 1)
            steps.append(((new_entry * dims + (direction + along + 1) % dims) << dims) | place)
    return steps


def hilbert_index(levels: Sequence[Column], bits: int) -> Column:
    """Place of a cell on the curve; ``levels`` are integers of ``bits`` bits."""
    dims = len(levels)
    steps = F.array(*(F.lit(s) for s in curve_steps(dims)))

    def corner(bit: Column) -> Column:
        bits_there = [
            F.floor(level / F.pow(F.lit(2), bit)).cast("int").bitwiseAND(F.lit(1)) * (1 << k)
            for k, level in enumerate(levels)
        ]
        return sum(bits_there[1:], bits_there[0])

    def descend(at: Column, bit: Column) -> Column:
        step = F.element_at(steps, F.floor(at["step"] / (1 << dims)).cast("int") * (1 << dims) + corner(bit) + 1)
        return F.struct(
            step.alias("step"),
            (at["place"] * (1 << dims) + step.bitwiseAND(F.lit((1 << dims) - 1))).cast("long").alias("place"),
        )

    start = F.struct(F.lit(0).alias("step"), F.lit(0).cast("long").alias("place"))
    return F.aggregate(F.array(*(F.lit(b) for b in reversed(range(bits)))), start, descend, lambda at: at["place"])


def quantised(df: DataFrame, names: Sequence[str], bits: int) -> list[Column]:
    """One level column per name, cut at approximate quantiles of the whole table.

    Text is ordered by the seven bytes after the prefix that all values share.
    NULL gets level 0.
    """
    texts = [n for n in names if isinstance(df.schema[n].dataType, StringType)]
    prefix = dict.fromkeys(texts, 0)
    if texts:
        ends = df.agg(*(f(n).alias(f"{f.__name__}_{n}") for n in texts for f in (F.min, F.max))).first()
        for n in texts:
            low, high = ((ends[f"{f}_{n}"] or "").encode() for f in ("min", "max"))
            prefix[n] = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))

    def code(n: str) -> Column:
        if n not in prefix:
            return F.col(n).cast("double")
        rest = F.substring(F.encode(n, "UTF-8"), prefix[n] + 1, 7)
        return F.conv(F.rpad(F.hex(rest), 14, "0"), 16, 10).cast("double")

    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(code(n), parts, 10_000).alias(n) for n in names)).first()
    return [
        F.coalesce(sum(((code(n) > F.lit(c)).cast("int") for c in cuts[n] or []), F.lit(0)), F.lit(0)) for n in names
    ]


def shard(
    df: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    shards: int = SHARDS,
    law: str = "rows",
    weight: str = "size",
    tie_breakers: Sequence[str] = ("doc_id", "text_crc32"),
    bits: int = LEVEL_BITS,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (place in the shard, gapless from 0) to narrow rows.

    ``law`` is ``rows`` (row counts at most one apart) or ``bytes`` (sums of ``weight``
    differ from equal shares by at most one row). ``tie_breakers`` order the rows of one
    cell; repeated rows get slots of their own. An empty table gives an empty result.
    """
    if law not in ("rows", "bytes"):
        raise ValueError(f"law must be rows or bytes, not {law!r}")
    ordered = running_total(
        df.withColumn("_curve", hilbert_index(quantised(df, dimensions, bits), bits)),
        ["_curve", *dimensions, *tie_breakers],
        {"_rank": F.lit(1).cast("long"), "_before": F.col(weight).cast("long")},
        "hilbert_shards",
    )
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(weight), F.lit(0))).first()
    at, whole = ("_rank", rows) if law == "rows" else ("_before", total)
    cut = ordered.withColumn("shard", F.expr(f"int(least({shards - 1}, {at} * {shards} div {max(whole, 1)}))"))
    if law == "rows":
        first = F.expr(f"(shard * bigint({rows}) + {shards - 1}) div {shards}")
    else:
        starts = cut.groupBy("shard").agg(F.min("_rank").alias("_first"))
        cut, first = cut.join(F.broadcast(starts), "shard"), F.col("_first")
    return cut.withColumn("slot", F.col("_rank") - first).drop("_curve", "_rank", "_before", "_first")


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows that carry ``shard`` and ``slot`` as one folder per shard, in slot order."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document: equal row counts over 16 shards along the curve.

    A NULL text counts as no bytes.
    """
    docs = load(spark, tables_dir, "documents").select(
        "doc_id",
        *DIMENSIONS,
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    return shard(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
