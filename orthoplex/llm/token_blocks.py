"""Token ids on disk in patched frame-of-reference blocks.

Ids are cut into blocks of equal count. A block stores its least id, and the differences
to it in as many bits as most of them need; the few larger ones are outliers, kept
in full in a list at the end of the block. A segment holds the blocks of some consecutive
documents with the byte at which each block starts, so a reader decodes just the blocks
that it needs.

Segments are rows of a Parquet table, the container that Spark can write to and read from
any store: ``documents`` and ``lengths`` say whose ids they hold, in ascending doc_id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orthoplex.llm.common import load, staged
from orthoplex.llm.word_tokens import encoder, slices, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
BLOCK = 512
# Share of a block's differences that its bit width must hold.
WIDTH_PERCENTILE = 0.9
# Ids after which a segment ends at the next document.
SEGMENT = 1 << 18

HEADER = np.dtype([("low", "<u4"), ("width", "u1"), ("outliers", "<u2")])
OUTLIER = np.dtype([("at", "<u2"), ("value", "<u4")])

SEGMENTS = "part_start long, documents array<long>, lengths array<long>, block_starts array<long>, blocks binary"


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Encoded blocks of unsigned 32-bit ids; the last one is filled up with its final id."""
    rows = np.append(ids, np.repeat(ids[-1:], -len(ids) % BLOCK)).astype("<u4").reshape(-1, BLOCK)
    low = rows.min(axis=1)
    above = rows - low[:, None]
    most = np.partition(above, int(BLOCK * WIDTH_PERCENTILE) - 1, axis=1)[:, int(BLOCK * WIDTH_PERCENTILE) - 1]
    width = np.frexp(most.astype(np.float64))[1]  # bits that the value needs
    outlier = above >> np.minimum(width, 31)[:, None].astype(np.uint32) > 0
    outlier[width > 31] = False
    packed: list[bytes] = [b""] * len(rows)
    for w in np.unique(width[width > 0]):
        here = np.flatnonzero(width == w)
        bits = np.unpackbits(above[here].view(np.uint8), axis=1, bitorder="little").reshape(len(here), BLOCK, 32)
        for i, row in zip(here, np.packbits(bits[:, :, :w].reshape(len(here), -1), axis=1, bitorder="little")):
            packed[i] = row.tobytes()
    head = np.zeros(len(rows), HEADER)
    head["low"], head["width"], head["outliers"] = low, width, outlier.sum(axis=1)
    owner, at = np.nonzero(outlier)
    extra = np.zeros(len(at), OUTLIER)
    extra["at"], extra["value"] = at, above[owner, at]
    ends = np.cumsum(head["outliers"], dtype=np.int64)
    return [
        head[i].tobytes() + packed[i] + extra[end - n : end].tobytes()
        for i, (end, n) in enumerate(zip(ends, head["outliers"].astype(np.int64)))
    ]


def unpack_blocks(blocks: bytes, starts: list[int], first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a segment, from the blocks that hold them."""
    if last - first > SEGMENT:  # a very long document: bounded memory for the bits
        cuts = [*range(first, last, SEGMENT), last]
        return np.concatenate([unpack_blocks(blocks, starts, a, b) for a, b in zip(cuts[:-1], cuts[1:])])
    wanted = range(first // BLOCK, -(-last // BLOCK))
    heads = np.array([np.frombuffer(blocks, HEADER, 1, starts[b])[0] for b in wanted], HEADER)
    ids = np.zeros((len(wanted), BLOCK), "<u4")
    for w in np.unique(heads["width"][heads["width"] > 0]):
        here = np.flatnonzero(heads["width"] == w)
        size = BLOCK * int(w) // 8
        raw = np.stack([np.frombuffer(blocks, np.uint8, size, starts[wanted[i]] + HEADER.itemsize) for i in here])
        bits = np.zeros((len(here) * BLOCK, 32), np.uint8)
        bits[:, :w] = np.unpackbits(raw, axis=1, bitorder="little").reshape(-1, w)
        ids[here] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    for i in np.flatnonzero(heads["outliers"]):
        after = starts[wanted[i]] + HEADER.itemsize + BLOCK * int(heads["width"][i]) // 8
        extra = np.frombuffer(blocks, OUTLIER, heads["outliers"][i], after)
        ids[i, extra["at"]] = extra["value"]
    ids += heads["low"][:, None]
    return ids.reshape(-1)[first - wanted.start * BLOCK : last - wanted.start * BLOCK]


def segment_row(part_start: int, documents: list, ids: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(ids)
    blocks = list(chunked_blocks(flat))
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    row = {
        "part_start": [part_start],
        "documents": pa.array([documents], pa.list_(pa.int64())),
        "lengths": pa.array([[len(i) for i in ids]], pa.list_(pa.int64())),
        "block_starts": pa.array([starts.tolist()], pa.list_(pa.int64())),
        "blocks": pa.array([b"".join(blocks)], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(row)


def chunked_blocks(ids: np.ndarray) -> Iterator[bytes]:
    """Blocks of any number of ids, a bounded part at a time."""
    for i in range(0, len(ids), SEGMENT):
        yield from pack_blocks(ids[i : i + SEGMENT])


def write_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, end it with ``END_ID`` and write the segments; returns the written table.

    Documents lie in ascending doc_id, NULL first, over the ranges of one sort. A NULL text
    is an empty one. Repeated rows are written each on their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents: list = []
        ids: list[np.ndarray] = []
        written = held = 0
        for batch in batches:
            names, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for first, part in slices(texts):
                for name, found in zip(names[first:], encoder(vocabulary).encode(part)):
                    documents.append(name)
                    ids.append(np.append(found, np.uint32(END_ID)))
                    held += len(ids[-1])
                    if held >= SEGMENT:
                        yield segment_row(written, documents, ids)
                        written, held, documents, ids = written + held, 0, [], []
        if documents:
            yield segment_row(written, documents, ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    segments = ordered.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(encode, SEGMENTS)
    return staged(segments.withColumn("part", F.spark_partition_id()), "token_blocks")


def read_tokens(segments: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from written segments."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stops = np.cumsum([0, *row["lengths"]])
                ids = unpack_blocks(row["blocks"], row["block_starts"], 0, int(stops[-1]))
                crcs = [zlib.crc32(ids[first:last].tobytes()) for first, last in zip(stops[:-1], stops[1:])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([row["part"]] * len(crcs), pa.int32()),
                        "doc_id": pa.array(row["documents"], pa.int64()),
                        "start": stops[:-1] + row["part_start"],
                        "n_tokens": pa.array(row["lengths"], pa.int64()),
                        "ids_crc32": pa.array(crcs, pa.int64()),
                    }
                )

    schema = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"
    sizes = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    docs = segments.mapInArrow(decode, schema).join(F.broadcast(before), "part")
    return docs.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the written files."""
    docs = load(spark, tables_dir, "documents")
    return read_tokens(write_tokens(docs, vocabulary or tokenizer_file(VOCABULARY)))
