"""Packing documents into training sequences by planning on their lengths.

Best fit runs over the counts of each length, not over documents: the plan says how many
pieces of each length go where, and its size depends on the sequence length alone. Pieces
then take the planned slots by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from orthoplex.llm.common import load, running_total, staged
from orthoplex.llm.word_tokens import MOST_PIECES, encoder, slices, tokenizer_file

VOCABULARY = "word_bpe_49k.json"
END_ID = 0
CAPACITY = 2048
# Pieces that a worker remembers while it also hands on ids, and texts that it then holds at once.
PIECES_BESIDE_IDS = 250_000
TEXTS_BESIDE_IDS = 500

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
SLOTS = "length long, first_rank long, end_rank long, sequence long, each long, place long"


def plan_slots(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Slots for all pieces, given how many there are of each length.

    Lengths go in from long to short, each into the open sequences with the least room that
    fits, else into new ones. Sequences with equal room are handled as one run. A slot row
    says that the pieces of a length with ranks from ``first_rank`` to ``end_rank`` lie
    ``each`` to a sequence, from ``sequence`` on, the first at ``place``.
    """
    slots: list[tuple[int, ...]] = []
    open_runs: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), by room
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(open_runs, (length, -1, -1))
            if at < len(open_runs):
                room, first, n = open_runs.pop(at)
            else:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = room // length
            full = min(n, left // each)
            over = min(left - full * each, each - 1) if full < n else 0
            for sequences, held in ((full, each), (1, over)):
                if sequences and held:
                    slots.append((length, rank, rank + sequences * held, first, held, capacity - room))
                    if room > held * length:
                        insort(open_runs, (room - held * length, first, sequences))
                    rank, left = rank + sequences * held, left - sequences * held
                    first, n = first + sequences, n - sequences
            if n:
                insort(open_runs, (room, first, n))
    return slots


def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with their ``ids`` no longer compressed."""
    expand = ZstdDecompressor().decompress
    for batch in batches:
        ids = pa.array([expand(raw) for raw in batch["ids"].to_pylist()], pa.binary())
        yield batch.set_column(batch.schema.names.index("ids"), "ids", ids)


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Token ids of every text with ``END_ID`` at the end, cut where they pass ``capacity``.

    A NULL text is an empty one. Ids are little-endian unsigned 32-bit integers, and ``ids`` holds
    them compressed, as they are written and shuffled before they are needed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, PIECES_BESIDE_IDS if with_ids else MOST_PIECES).encode
        step = TEXTS_BESIDE_IDS if with_ids else None
        compress = ZstdCompressor(level=3).compress
        for batch in (part for whole in batches for part in pa.Table.from_batches([whole]).to_batches(max_chunksize=step)):
            names = batch["doc_id"].to_pylist()
            for first, texts in slices(batch["text"].to_pylist()):
                rows = []
                for name, found in zip(names[first:], encode(texts)):
                    ids = np.append(found, np.uint32(END_ID)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        raw = ids[start : start + capacity].tobytes()
                        rows.append((name, piece, start, len(raw) // 4, zlib.crc32(raw), compress(raw) if with_ids else None))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Sequences are filled without gaps from offset 0. Repeated rows are packed each on their
    own; no documents give no pieces. ``with_ids`` adds the ids themselves, as ``ids``.
    """
    pieces = staged(
        cut_pieces(docs, vocabulary, capacity, with_ids).withColumn("_row", F.monotonically_increasing_id()),
        "token_pieces",
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shorter = dict(zip(sorted(counts), np.cumsum([0, *(counts[n] for n in sorted(counts))]).tolist()))
    # Ranks run over all lengths, so a slot's ranks start after the pieces that are shorter.
    slots = [(n, a + shorter[n], b + shorter[n], *rest) for n, a, b, *rest in plan_slots(counts, capacity)]
    slot_table = docs.sparkSession.createDataFrame(slots, SLOTS)
    ranked = running_total(pieces.drop("ids"), ["length", "_row"], {"rank": F.lit(1).cast("long")}, "piece_ranks")
    placed = ranked.join(F.broadcast(slot_table), "length").where("rank >= first_rank and rank < end_rank")
    packed = placed.select(
        "_row",
        *(c for c in pieces.columns if c not in ("_row", "ids")),
        F.expr("sequence + (rank - first_rank) div each").alias("sequence_id"),
        F.expr("place + (rank - first_rank) % each * length").alias("offset"),
    )
    if with_ids:
        packed = packed.join(pieces.select("_row", "ids"), "_row").drop("_row")
        return packed.mapInArrow(expanded, packed.schema)
    return packed.drop("_row")


def document_packing(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of at most 2048 tokens."""
    return pack(load(spark, tables_dir, "documents"), vocabulary or tokenizer_file(VOCABULARY))


def packed_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Packed pieces with their ids, ready to be laid out as training sequences."""
    return pack(docs, vocabulary or tokenizer_file(VOCABULARY), with_ids=True)
