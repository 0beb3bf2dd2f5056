"""Exact Jaccard join of texts on word shingles, with signature trees.

Texts with equal shingle sets are one from the start. Two different sets that reach the
threshold differ in few shingles, so when the hash range is cut into more parts than
that, they agree on a whole part. The checksums of parts are keys, and sets that share keys
form families. These are small, as common phrases are left out of the parts at first. A
signature tree compares the sets of a family: its nodes hold the union of the bitmaps below
them and the range of their sizes, and pairs of nodes are followed down only while their sets
could still overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from orthoplex.llm.common import load, staged
from orthoplex.operators.graph import connected_components

WORDS = 3
# Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 90
# A size class ends at this multiple of its start.
CLASS_GROWTH = 1.5
# With this many parts or fewer, cutting anew is cheaper than spare parts for the empty ones.
FEW_PARTS = 12
# Cuts with too many empty parts after which every shingle gives a key of its own.
MOST_CUTS = 64
# So many of the cuts leave out common shingles.
RARE_CUTS = 2
# Shingles count as common if this many of a sample of texts have them.
SAMPLE_TEXTS, COMMON_TEXTS, MOST_COMMON = 5000, 3, 200_000
# Shingles on one page of a family; a set counts as PAGE_LEAST at least.
PAGE_SHINGLES = 400_000
PAGE_LEAST = 400
FAN_OUT = 8
# Words whose hashes a task remembers; past this it starts afresh.
MOST_WORDS = 250_000
# Texts whose shingles and keys a task holds at once.
TEXTS_AT_ONCE = 500
# Bytes of bitmaps compared at once.
COMPARE_BYTES = 1 << 25

MIX = np.uint64(0xD6E8FEB86659FD93)  # an odd 64-bit multiplier with well-spread bits


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time: the shingles and keys of a text take many times its own room."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


class Shingler:
    """Shingle sets of texts as sorted 64-bit hashes; remembers the hashes of words."""

    def __init__(self, words: int) -> None:
        self.words, self.known = words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # both ASCII only
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        for w in words:
            if w not in self.known:
                self.known[w] = xxh3_64_intdigest(w)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        span = min(self.words, len(words))
        if not span:
            return hashes
        joined = np.full(len(words) - span + 1, span, np.uint64)
        for i in range(span):
            joined = mixed(joined + hashes[i : len(words) - span + 1 + i])
        return np.unique(joined)


def most_different(size: int, percent: int, most: int | None = None) -> int:
    """Most shingles in just one of two linked sets, the smaller of at most ``size``, the larger of at most ``most``."""
    return (size + (size * 100 // percent if most is None else most)) * (100 - percent) // (100 + percent)


@cache
def part_count(most: int, different: int) -> int:
    """Parts of which sets of up to ``most`` shingles mostly fill more than they can differ in, ``different`` for the largest."""
    parts = different + 1
    while parts > FEW_PARTS and parts * (1 - (1 - 1 / parts) ** most) < different + 1 + parts**0.5 / 4 and parts < 2 * most:
        parts += 1 + parts // 200
    return parts


def class_keys(shingles: np.ndarray, rare: np.ndarray, least: int, most: int, percent: int) -> list[np.ndarray]:
    """Keys of a set for the links whose smaller set has from ``least`` to ``most`` shingles.

    The set and such a partner differ in ``different`` shingles at most, and so in as many
    parts of a cut at most. Empty parts give no key, as sets with nothing in common share them. A set
    that fills more parts than ``different`` therefore agrees in one with every partner that was cut
    the same way. All filled parts before the first such one differ, so it is among the first
    ``different + 1`` that either set fills, and no others need a key. Until a set fills that many,
    it is cut anew, and so are its partners or they have stopped at an earlier cut, where the same
    holds. Should no cut do, single shingles are keys, of which linked sets always share one.

    The first cuts are of the ``rare`` shingles alone, in which linked sets differ no more than in all.
    A part that holds just a common phrase would tie texts that have nothing else in common.
    """
    size, widest = len(shingles), most_different(most, percent)
    different = most_different(size, percent) if size <= most else most_different(most, percent, size)
    parts, label = part_count(most, widest), (MOST_CUTS + 1) * least
    edges = (np.arange(1, parts) * (2.0**64 / parts)).astype(np.uint64)
    keys, values = [], rare
    for turn in range(MOST_CUTS if least > widest else 0):
        cuts = np.concatenate([[0], np.searchsorted(values, edges), [len(values)]]).astype(np.int64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values), dtype=np.uint64)])
        full = np.flatnonzero(cuts[1:] > cuts[:-1])[: different + 1]
        keys.append(mixed(sums[cuts[full + 1]] - sums[cuts[full]] + mixed(full.astype(np.uint64)) + np.uint64(label + turn)))
        if len(full) > different:
            return keys
        values = shingles if turn == RARE_CUTS - 1 else np.sort(mixed(values + np.uint64(1)))
    return [*keys, mixed(shingles + np.uint64(label + MOST_CUTS))]


def part_keys(shingles: np.ndarray, percent: int = PERCENT, common: np.ndarray | None = None) -> np.ndarray:
    """Keys of which any two different linked sets share one.

    A set has keys for its own size class, and for those below where a partner may be. ``common``
    has shingles of many texts in ascending order, the same ones for all sets; which they are
    changes how many unrelated sets share a key, but no link.
    """
    size, low, rare = len(shingles), 1, shingles
    if common is not None and len(common):
        rare = shingles[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles]
    keys: list[np.ndarray] = []
    while low <= size:
        high = int(low * CLASS_GROWTH) + 1
        # Without a difference, sets of this size link only when equal.
        if most_different(high - 1, percent) and (size < high or -(-size * percent // 100) < high):
            keys += class_keys(shingles, rare, low, high - 1, percent)
        low = high
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def set_id(shingles: np.ndarray) -> bytes:
    return xxh3_128_digest(shingles.tobytes())


def node_of(set_id: bytes) -> int:
    """A short form of a set id. Two sets with the same one only join their families."""
    return int.from_bytes(set_id[:8], "little", signed=True)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, node`` of every text; the last two are NULL for an empty set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles_of = Shingler(words)
        for batch in small_batches(batches):
            found = [shingles_of(text.as_py()) for text in batch["text"]]
            ids = [set_id(shingles) if len(shingles) else None for shingles in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(map(len, found), pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([i and node_of(i) for i in ids], pa.int64()),
                ],
                ["doc_id", "n_shingles", "set_id", "node"],
            )

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_id binary, node long")


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles that several different texts of a sample have, the most frequent ones at most, in ascending order."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles_of = Shingler(words)
        for batch in small_batches(batches):
            found = [np.zeros(0, np.uint64), *(shingles_of(text.as_py()) for text in batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["shingle"])

    texts = docs.select("text").sample(min(1.0, SAMPLE_TEXTS / max(docs.count(), 1)), 1).distinct()
    counts = texts.mapInArrow(shingled, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON_TEXTS)
    most = counts.orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).toArrow()
    return np.sort(most["shingle"].to_numpy().view(np.uint64))


def set_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, key`` of the shingle sets of all texts.

    Keys take more room than the texts' own ids, so they are made where they are needed and
    never stored. A task gives those of a set once, however many copies of its text it reads.
    """
    common = common_shingles(docs, words)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles_of, given = Shingler(words), set()
        for batch in small_batches(batches):
            nodes, keys = [], []
            for text in batch["text"]:
                shingles = shingles_of(text.as_py())
                node = node_of(set_id(shingles))
                if node not in given:
                    nodes.append(node)
                    keys.append(part_keys(shingles, percent, common))
                    given.add(node)
            if len(given) > 1_000_000:
                given.clear()
            owners = np.repeat(np.array(nodes, np.int64), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners), pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))], ["node", "key"]
            )

    return docs.select("text").mapInArrow(describe, "node long, key long")


def bitmaps(sets: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """One packed bitmap per set over the shingles that some, but not all, sets share.

    Also returns how many shingles all sets share. A shingle of one set alone adds to no
    overlap and has no bit, so overlaps computed from the bitmaps are exact.
    """
    every, index, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    useful = (count > 1) & (count < len(sets))
    column = np.cumsum(useful) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    kept = useful[index]
    width = -(-int(useful.sum()) // 64) * 8 or 8
    bits = np.zeros((len(sets), width), np.uint8)
    at = column[index[kept]]
    np.bitwise_or.at(bits, (owner[kept], at // 8), (1 << (at % 8)).astype(np.uint8))
    return bits.view(np.uint64), int((count == len(sets)).sum())


def tree_links(sets: list[np.ndarray], percent: int, cut: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of sets, found by dual traversal of a signature tree.

    With ``cut`` above 0, only pairs with one set before it and one from it on are wanted.
    """
    bits, shared = bitmaps(sets)
    sizes = np.array([len(s) for s in sets])
    side = np.arange(len(sets)) >= cut if cut else np.zeros(len(sets), bool)
    # Similar bitmaps sort near each other, which keeps the unions above them small.
    order = np.array(sorted(range(len(sets)), key=lambda i: (side[i], bits[i].tobytes())))
    levels = [(bits[order], sizes[order], sizes[order])]
    while len(levels[-1][0]) > 1:
        union, least, most = levels[-1]
        starts = np.arange(0, len(union), FAN_OUT)
        levels.append(
            (np.bitwise_or.reduceat(union, starts), np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts))
        )
    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        union, least, most = levels[depth]
        if depth < len(levels) - 1:  # all pairs of children of the open pairs
            step = np.arange(FAN_OUT)
            a = np.repeat(a * FAN_OUT, FAN_OUT**2) + np.tile(np.repeat(step, FAN_OUT), len(a))
            b = np.repeat(b * FAN_OUT, FAN_OUT**2) + np.tile(np.tile(step, FAN_OUT), len(b))
            inside = (a <= b) & (b < len(union))
            a, b = a[inside], b[inside]
        overlap = np.empty(len(a), np.int64)
        chunk = max(1, COMPARE_BYTES // (8 * union.shape[1]))
        for i in range(0, len(a), chunk):
            both = union[a[i : i + chunk]] & union[b[i : i + chunk]]
            overlap[i : i + chunk] = np.bitwise_count(both).sum(axis=1, dtype=np.int64) + shared
        # No pair below overlaps more than this, nor more than the smaller set.
        overlap = np.minimum(overlap, np.minimum(most[a], most[b]))
        fits = 100 * overlap >= percent * (np.maximum(least[a] + least[b] - overlap, np.maximum(least[a], least[b])))
        a, b = a[fits], b[fits]
    a, b = order[a], order[b]
    wanted = (a != b) & ((side[a] != side[b]) if cut else True)
    return a[wanted], b[wanted]


def families(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, family`` of the shingle sets that share a key with another one."""
    # Each set is tied to the one before it under the same key, so a frequent key stays linear.
    before = F.lag("node").over(Window.partitionBy("key").orderBy("node"))
    ties = set_keys(docs, words, percent).select(F.col("node").alias("src"), before.alias("dst")).where("dst is not null and src != dst")
    ties = staged(ties.distinct(), "shingle_ties")
    return connected_components(ties).select(F.col("vertex").alias("node"), F.col("label").alias("family"))


def family_links(docs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``set_id, _id, other, other_id, links``: each linked set, one that it is connected to, and its number of links.

    ``texts`` has the size and the least doc_id of every different set. Large families are laid
    out on pages by set size, and every two pages whose sizes allow a link meet in a task of
    their own, which reads two pages at most.
    """
    weight = F.sum(F.greatest("size", F.lit(PAGE_LEAST)))
    so_far = weight.over(Window.partitionBy("family").orderBy("size", "set_id"))
    page = F.floor(so_far / PAGE_SHINGLES).cast("int")
    placed = staged(families(docs, words, percent).join(texts, "node").withColumn("page", page), "shingle_families")
    pages = placed.groupBy("family", "page").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    low, high = pages.alias("low"), pages.alias("high")
    meetings = low.join(high, "family").where(
        (F.col("low.page") <= F.col("high.page")) & (F.col("low.most") * 100 >= F.col("high.least") * percent)
    )
    meetings = meetings.select("family", F.col("low.page").alias("low_page"), F.col("high.page").alias("high_page"))
    seats = meetings.withColumn("page", F.explode(F.array_distinct(F.array("low_page", "high_page"))))
    # Families grow with the documents, so both sides are shuffled at every size.
    members = placed.hint("merge").join(docs.select(F.col("doc_id").alias("_doc"), "text"), F.col("_id").eqNullSafe(F.col("_doc")))

    linked = pa.schema(
        [("set_id", pa.binary()), ("_id", pa.int64()), ("other", pa.binary()), ("other_id", pa.int64()), ("links", pa.int64())]
    )

    def link(group: pa.Table) -> pa.Table:
        shingles_of = Shingler(words)
        pages_here = group["page"].to_numpy()
        found: dict[bytes, tuple[int, np.ndarray]] = {}
        doc_ids = dict(zip(group["set_id"].to_pylist(), group["_id"].to_pylist()))
        for page, expected, text in zip(pages_here, group["set_id"].to_pylist(), group["text"]):
            shingles = shingles_of(text.as_py())
            if len(shingles) and set_id(shingles) == expected:  # not another text that repeats the doc_id
                found[expected] = (int(page), shingles)
        ids = sorted(found, key=lambda i: found[i][0])
        first = found[ids[0]][0] if ids else 0
        cut = sum(found[i][0] == first for i in ids) % max(len(ids), 1)
        rows: dict[str, list] = {c: [] for c in linked.names}
        if len(ids) > 1 and (cut or group["low_page"][0] == group["high_page"][0]):
            a, b = tree_links([found[i][1] for i in ids], percent, cut)
            degree = np.bincount(np.concatenate([a, b]), minlength=len(ids))
            root = np.arange(len(ids))
            while (np.minimum(root[a], root[b]) != np.maximum(root[a], root[b])).any():
                least = np.minimum(root[a], root[b])
                np.minimum.at(root, a, least)
                np.minimum.at(root, b, least)
                root = root[root]
            for i in np.flatnonzero(degree):
                one, other = ids[i], ids[root[i]]
                for column, value in zip(rows.values(), (one, doc_ids[one], other, doc_ids[other], int(degree[i]))):
                    column.append(value)
        return pa.table(rows, linked)

    met = members.join(seats, ["family", "page"]).select("family", "low_page", "high_page", "page", "set_id", "_id", "text")
    return met.groupBy("family", "low_page", "high_page").applyInArrow(
        link, "set_id binary, _id long, other binary, other_id long, links long"
    )


def linked_texts(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` of every document.

    ``component_id`` is the least doc_id that links lead to, the document itself included.
    ``n_links`` counts the different shingle sets that the document's own set links to; documents
    with equal sets are linked without being counted. NULL, empty and blank texts have no
    shingles and are linked with nothing. Repeated rows are copies of each other.
    """
    sets = staged(shingle_sets(docs, words), "shingle_sets")
    texts = sets.where("set_id is not null").groupBy("set_id", "node").agg(F.min("doc_id").alias("_id"), F.first("n_shingles").alias("size"))
    texts = staged(texts, "shingle_texts")
    links = staged(family_links(docs, texts, words, percent), "shingle_links")

    def vertex(doc_id: str, set_id: str) -> Column:
        """Sets in the order of their least doc_id, so the least of a component names it."""
        return F.struct(F.col(doc_id).isNull().alias("nameless"), F.col(doc_id).alias("id"), F.col(set_id).alias("set_id"))

    groups = connected_components(links.select(vertex("_id", "set_id").alias("src"), vertex("other_id", "other").alias("dst")))
    groups = groups.select(F.col("vertex.set_id").alias("set_id"), F.col("label.id").alias("least"))
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("n_links"))
    classes = texts.join(degrees.join(groups, "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("least", "_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    # Once written, the classes are a plain side of the join, and Spark can split a text with many copies.
    with_words = sets.select("doc_id", "n_shingles", "set_id").join(staged(classes, "shingle_classes"), "set_id").drop("set_id")
    without = sets.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return with_words.unionByName(without).select("doc_id", "n_shingles", "component_id", "n_links")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return linked_texts(load(spark, tables_dir, "documents"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near duplicates: one row of each linked group stays, the one with the least doc_id.

    Rows may repeat or lack a doc_id. Rows without shingles are copies only of those with the same doc_id.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = linked_texts(rows.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id", (F.col("n_shingles") == 0).alias("_empty"))
    group = F.when(F.col("_empty"), F.coalesce("doc_id", "_row")).otherwise(F.col("component_id"))
    nameless = F.col("doc_id").isNull()
    kept = (
        rows.select("_row", "doc_id")
        .join(groups, "_row")
        .groupBy("_empty", (F.col("_empty") & nameless).alias("_alone"), group.alias("_group"))
        .agg(F.min(F.struct(nameless.alias("nameless"), "doc_id", "_row"))["_row"].alias("_row"))
    )
    # Once written, a small list of rows is known to be small, and the texts need no shuffle.
    return rows.join(staged(kept.select("_row"), "kept_rows"), "_row").select(*docs.columns)
