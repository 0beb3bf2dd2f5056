"""How the wording of each source differs from that of the others in its language.

Terms are counted by 64-bit digests, and only these are shuffled. Their texts stay in the
written table of counts until it is known which terms are frequent enough. The least and the
greatest text of each such digest then show whether several terms share it; those are
counted again by their texts. Texts are joined to the terms that are reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orthoplex.llm.common import load, staged

# Documents of a language that must hold a term.
LEAST_DOCS = 30
# Occurrences added to every term, so that absent ones have a rate too.
ADDED = 5
RATE_UNIT = 1_000_000_000
MOST_TERMS = 50
DIGEST_BITS = 64
# Bytes of a text that are split at once, and terms that a task counts before it hands them on.
STRETCH = 1 << 22
COUNTED = 1_000_000

# Letters of terms: ASCII letters, lower-cased, and every byte of the characters beyond ASCII.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

PARTS = "lang string, source string, digest long, term string, n long, docs long"
TERM = ["lang", "digest", "twin"]


def terms_of(text: str) -> Iterator[list[bytes]]:
    """Terms of a text in UTF-8, one stretch of the text after another."""
    raw = text.encode("utf-8", "replace").translate(_LETTERS)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + STRETCH)
        end = len(raw) if end < 0 else end
        yield raw[start:end].split()
        start = end


def term_parts(docs: DataFrame, digest_bits: int = DIGEST_BITS) -> DataFrame:
    """Occurrences and documents of each term, by task, language and source; one row without term per group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
        holders: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in uses.items():
                digests = [(xxh3_64_intdigest(t) >> (64 - digest_bits)) - (1 << (digest_bits - 1)) for t in counts]
                columns = {
                    "lang": pa.array([lang], pa.string()).take(pa.array([0] * (len(counts) + 1), pa.int32())),
                    "source": pa.array([source], pa.string()).take(pa.array([0] * (len(counts) + 1), pa.int32())),
                    "digest": pa.array([*digests, None], pa.int64()),
                    "term": pa.array([*counts, None], pa.binary()).cast(pa.string()),
                    "n": pa.array([*counts.values(), 0], pa.int64()),
                    "docs": pa.array([*map(holders[lang, source].__getitem__, counts), 0], pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns)
            uses.clear()
            holders.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                found = set()
                group = uses[lang, source]
                for terms in terms_of(text.as_py()):
                    group.update(terms)
                    found.update(terms)
                holders[lang, source].update(found)
            if sum(map(len, uses.values())) > COUNTED:
                yield from rows()
        yield from rows()

    named = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return named.mapInArrow(count, PARTS)


def frequent(counts: DataFrame, term: list[str], least_docs: int) -> DataFrame:
    """Counts of the terms that enough documents of their language hold, with ``lang_n`` for all its sources."""
    each = counts.repartition(*term).groupBy(*term, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    whole = Window.partitionBy(*term)
    summed = each.withColumns({"lang_n": F.sum("n").over(whole), "lang_docs": F.sum("docs").over(whole)})
    return summed.where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs")


def kept_terms(parts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """Counts by ``lang, digest, twin, source`` of the frequent terms, and the text of each.

    ``twin`` numbers the terms that share a digest.
    """
    parts = parts.where("digest is not null")
    kept = staged(frequent(parts.select("lang", "source", "digest", "n", "docs"), ["lang", "digest"], least_docs), "kept_digests")
    texts = (
        parts.select("lang", "digest", "term")
        .join(kept.select("lang", "digest").distinct(), ["lang", "digest"])
        .groupBy("lang", "digest")
        .agg(F.min("term").alias("term"), F.max("term").alias("last"))
    )
    texts = staged(texts, "digest_texts")
    shared = texts.where("term != last").select("lang", "digest")
    again = frequent(parts.join(shared, ["lang", "digest"], "left_semi"), ["lang", "digest", "term"], least_docs)
    number = F.dense_rank().over(Window.partitionBy("lang", "digest").orderBy("term"))
    again = staged(again.withColumn("twin", number), "split_terms")
    counts = kept.join(shared, ["lang", "digest"], "left_anti").withColumn("twin", F.lit(0)).unionByName(again.drop("term"))
    names = texts.where("term = last").select("lang", "digest", F.lit(0).alias("twin"), "term")
    return counts, names.unionByName(again.select(*TERM, "term").distinct())


def rate(n: str, total: str, terms: str) -> Column:
    """Smoothed share of ``n`` occurrences in ``total``: 1 plus whole parts of ``RATE_UNIT``."""
    above = f"cast({n} + {ADDED} as decimal(20, 0)) * {RATE_UNIT}"
    return F.expr(f"1 + ({above}) div nullif({total} + {ADDED} * {terms}, 0)")


def source_groups(parts: DataFrame, counts: DataFrame) -> DataFrame:
    """Every source of every language, with its kept terms and occurrences, and ``absent``, the rate of a term it lacks."""
    sources = parts.where("digest is null").select("lang", "source").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.select(*TERM, "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    known = sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    return known.na.fill(0, ["total", "terms", "lang_total"]).withColumn("absent", rate("0", "total", "terms"))


def source_distances(rates: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed difference of rates for every two sources of a language.

    Terms first count as absent from both sources. Then each source corrects this for the terms it
    has, by how often each rate occurs, and each pair for the terms in both. So only shared terms are
    joined, and sources with few terms in common cost little.
    """
    apart = lambda a, b: F.abs(F.col(a) - F.col(b))
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    pair = ["lang", "source", "item"]
    lacking = groups.join(other, "lang").where("source != item")
    lacking = lacking.select(*pair, F.coalesce(F.col("terms") * apart("absent", "item_absent"), F.lit(0)).alias("value"))
    levels = rates.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("held"))
    own = levels.join(other, "lang").where("source != item")
    own = own.select(*pair, (F.col("held") * (apart("p", "item_absent") - apart("absent", "item_absent"))).alias("value"))
    theirs = rates.select(*TERM, F.col("source").alias("item"), F.col("p").alias("item_p"), F.col("absent").alias("item_absent"))
    shared = rates.join(theirs, TERM).where("source < item")
    gap = apart("p", "item_p") - apart("p", "item_absent") - apart("item_p", "absent") + apart("absent", "item_absent")
    shared = shared.groupBy(*pair).agg(F.sum(gap).alias("value"))
    turned = lambda df: df.unionByName(df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return lacking.unionByName(turned(own)).unionByName(turned(shared)).groupBy(*pair).agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = MOST_TERMS, digest_bits: int = DIGEST_BITS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs within its language.

    Part ``pair`` has every other source of the language by its summed difference of rates, part
    ``term`` the ``most_terms`` terms that the source uses most above the rate of the language. Ranks
    go by falling value, then by item. A NULL ``lang``, ``source`` or ``text`` is an empty one;
    repeated rows count each time. A source alone in its language has no ``pair`` rows, and one
    without frequent terms no ``term`` rows. Columns other than these three are not read.
    """
    parts = staged(term_parts(docs, digest_bits), "term_parts")
    counts, texts = kept_terms(parts, least_docs)
    groups = staged(source_groups(parts, counts), "source_groups")
    rates = staged(
        counts.join(groups, ["lang", "source"]).select(
            *TERM, "source", "absent", rate("n", "total", "terms").alias("p"), rate("lang_n", "lang_total", "terms").alias("q")
        ),
        "term_rates",
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    by_item = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(rates, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    above = rates.where("p > q").withColumn("value", F.col("p") - F.col("q"))
    # Ties stay until their texts are known.
    leading = above.withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= most_terms)
    terms = leading.join(texts, TERM).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(by_item))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= most_terms))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Difference of every source of the documents from the others in its language."""
    return divergence(load(spark, tables_dir, "documents"))
