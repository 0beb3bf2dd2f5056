"""Text quality by supervised subword embeddings.

Words, pairs of neighbouring words and byte n-grams are hashed to buckets, each with a learned
vector. A text is the mean of its vectors, one mean per kind of feature, and a softmax over
that gives its quality. Vectors and output are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.llm.common import load
from orthoplex.llm.language_mixture import held_out_part

# Labelled texts that the classifier is trained on, at most.
TRAINING_TEXTS = 4000
BUCKETS = 1 << 16
GRAMS = (1, 2, 3)
KINDS = len(GRAMS) + 2
SIZE = 8
# Training steps at least, so that few labelled texts are gone through more often.
STEPS = 600
BATCH = 32
STEP = 0.5
THRESHOLD = 0.3
# Bytes of a text that are read at once; features do not span two stretches.
STRETCH = 1 << 20

MIX = np.uint32(2654435761)  # an odd 32-bit multiplier with well-spread bits

# White space separates words and has no hash.
BLANK = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
LETTER_HASH = np.where(BLANK, 0, np.random.default_rng(0).integers(1, 1 << 32, 256)).astype(np.uint32)


def stretches(text: str) -> Iterator[np.ndarray]:
    """UTF-8 bytes of a text with a space at either end, cut at spaces where it is long."""
    raw, start = text.encode("utf-8", "replace"), 0
    while start < len(raw):
        end = len(raw) if len(raw) - start <= STRETCH else raw.rfind(b" ", start + 1, start + STRETCH)
        end = start + STRETCH if end < 0 else end
        yield np.frombuffer(b" " + raw[start:end] + b" ", np.uint8)
        start = end


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * MIX) >> np.uint32(16)


def features(raw: np.ndarray) -> list[np.ndarray]:
    """Buckets of each kind of feature in a stretch of text.

    A pair of words is hashed by the difference of their hashes, so all words that repeat the one before
    them share a bucket.
    """
    letters = raw.astype(np.uint32)
    gram, found = letters, []
    for size in GRAMS:
        if size > 1:
            gram = gram[:-1] << np.uint32(8) | letters[size - 1 :]
        found.append(buckets(gram))
    blank = BLANK[raw]
    start = np.flatnonzero(blank[:-1] > blank[1:]) + 1
    if not len(start):
        return [*found, start, start]
    place = np.arange(start[0], len(raw), dtype=np.uint32)
    place -= np.repeat(start.astype(np.uint32), np.diff(start, append=len(raw)))
    # The sum over a word depends on which letter is where; white space adds nothing.
    spread = LETTER_HASH[raw[start[0] :]] * (place * MIX | np.uint32(1))
    words = np.add.reduceat(spread, start - start[0], dtype=np.uint32)
    return [*found, buckets(words), buckets(words[1:] - words[:-1])]


def weights(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text, numbered over all kinds, and the part that each has in the mean of its kind."""
    total = np.zeros(KINDS * BUCKETS, np.float32)
    for raw in stretches(text):
        for kind, found in enumerate(features(raw)):
            total[kind * BUCKETS : (kind + 1) * BUCKETS] += np.bincount(found, minlength=BUCKETS)
    by_kind = total.reshape(KINDS, BUCKETS)
    by_kind /= np.maximum(by_kind.sum(axis=1, keepdims=True), 1)
    seen = np.flatnonzero(total)
    return seen, total[seen]


def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float]:
    """What each feature adds to the log-odds of label 1, and the log-odds of a text without features.

    The output is linear in a text's vector, so each learned vector comes down to one number.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (KINDS * BUCKETS, SIZE)).astype(np.float32)
    output, bias = np.zeros((SIZE, 2), np.float32), np.log(np.bincount(labels, minlength=2) + 0.5).astype(np.float32)
    described = [weights(t) for t in texts]
    rounds = -(-STEPS * BATCH // len(texts))
    for number in range(rounds):
        order = rng.permutation(len(texts))
        step = np.float32(STEP * (1 - number / rounds))
        for first in range(0, len(order), BATCH):
            chosen = order[first : first + BATCH]
            seen = np.concatenate([described[i][0] for i in chosen])
            part = np.concatenate([described[i][1] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(described[i][0]) for i in chosen])
            unique, at = np.unique(seen, return_inverse=True)
            mass = np.zeros((len(chosen), len(unique)), np.float32)
            mass[owner, at] = part
            means = mass @ vectors[unique]
            odds = np.exp(means @ output + bias - (means @ output + bias).max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            back = error @ output.T
            output -= step * (means.T @ error)
            bias -= step * error.sum(axis=0)
            vectors[unique] -= step * len(chosen) * (mass.T @ back)
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def learn(labelled: DataFrame, most_texts: int = TRAINING_TEXTS) -> tuple[np.ndarray, float]:
    """Train on ``doc_id, text, label``, of which a seeded sample of at most ``most_texts`` rows is read.

    One task trains on the sample, and the driver receives one number per feature.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).to_pylist()
        added, bias = train([r["text"] or "" for r in rows], np.array([r["label"] for r in rows], np.int64))
        yield pa.RecordBatch.from_pydict({"added": [added.astype(np.float32).tobytes()], "bias": [bias]})

    drawn = F.xxhash64("doc_id", "text")
    sample = labelled.select("text", F.col("label").cast("long").alias("label")).orderBy(drawn, "text", "label")
    row = sample.limit(most_texts).coalesce(1).mapInArrow(fit, "added binary, bias double").first()
    return (np.frombuffer(row["added"], np.float32), row["bias"]) if row else (np.zeros(KINDS * BUCKETS, np.float32), 0.0)


def judge(docs: DataFrame, added: np.ndarray, bias: float) -> DataFrame:
    """Add ``score``, the probability of label 1, to every document and drop its text."""
    columns = [c for c in docs.columns if c not in ("text", "score")]
    by_kind = added.reshape(KINDS, BUCKETS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.full(len(batch), bias)
            for i, text in enumerate(batch["text"]):
                total, held = np.zeros(KINDS), np.zeros(KINDS)
                for raw in stretches(text.as_py() or ""):
                    for kind, found in enumerate(features(raw)):
                        total[kind] += by_kind[kind][found].sum(dtype=np.float64)
                        held[kind] += len(found)
                odds[i] += (total / np.maximum(held, 1)).sum()
            scores = pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), scores], [*columns, "score"])

    schema = docs.select(*columns).withColumn("score", F.lit(0.0)).schema
    return docs.select(*columns, "text").mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth.

    NULL, empty and blank texts get the score of a text without features. Repeated rows get equal
    scores; a document with several labels counts once for each, and NULL labels are passed over.
    Without any label, all scores are one half.
    """
    docs = load(spark, tables_dir, "documents").select("doc_id", held_out_part().alias("held_out"), "text")
    labels = load(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).where("label is not null")
    # The sample is drawn among the labels, so only its texts are moved.
    sample = labels.where(~held_out_part()).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_TEXTS)
    added, bias = learn(docs.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label"))
    scored = judge(docs, added, bias)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
