"""Scoring documents by masked pseudo-likelihood.

A small network sees the words on both sides of a position and predicts the word there.
It is trained on every position of the corpus, each masked in one round: every task improves a copy of the
model on its own documents, and the copies are averaged after each round. A document's
score is the sum of the log-probabilities that the final model gives to each of its words.

The words of the vocabulary are split into equal classes by frequency, and a
probability is that of the class times that of the word within it, so a prediction costs
the square root of the vocabulary. Rarer words share ids, and the probability of such a
word is that of its id times the word's own share of the id's occurrences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.llm.common import load, staged

CLASSES = 64
CLASS_WORDS = 64
VOCABULARY = CLASSES * CLASS_WORDS
# The last ids stand for all rarer words, dealt by a checksum.
OTHERS = CLASS_WORDS
# Words whose counts every task holds; those of all others are joined to the texts.
COUNTED = 1 << 16
# Positions seen on either side.
REACH = (-2, -1, 1, 2)
EDGE = VOCABULARY
HIDDEN = 32
# Rounds of training; each position is masked in one of them.
ROUNDS = 3
STEP = 0.1
# Positions per training step and per scoring step.
BATCH = 8192
SCORED = 1 << 15
# Models that one task averages.
FAN_IN = 16

Model = dict[str, np.ndarray]


def shared_id(word: str) -> int:
    return VOCABULARY - OTHERS + crc32(word.encode()) % OTHERS


class Codes(dict):
    """Places of words in the list of counted ones; others are noted and get a place after it by their id."""

    def __init__(self, counted: list[str]) -> None:
        super().__init__((word, i) for i, word in enumerate(counted))
        self.after, self.noted = len(counted) - (VOCABULARY - OTHERS), []

    def __missing__(self, word: str) -> int:
        self.noted.append(word)
        return self.after + shared_id(word)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(word, n)`` over the texts of one task, in bounded parts."""
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch["text"]:
            counts.update((text.as_py() or "").split())
            if len(counts) > 500_000:
                yield rows()
                counts.clear()
    yield rows()


def encode(docs: DataFrame) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Word ids of every document, the counts of all words, and how often each id occurs.

    ``own`` sums the logarithms of the counts of a document's words with shared ids, except
    for those in ``uncounted``. ``row`` tells documents apart.
    """
    words = docs.select("text").mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = staged(words, "word_counts")
    common = words.orderBy(F.desc("n"), "word").limit(COUNTED).collect()
    counted = [r["word"] for r in common]
    alone = min(len(counted), VOCABULARY - OTHERS)
    last = np.arange(VOCABULARY - OTHERS, VOCABULARY)
    id_at = np.concatenate([np.arange(alone), [shared_id(w) for w in counted[alone:]], last]).astype(np.uint16)
    log_count = np.concatenate([np.zeros(alone), np.log([r["n"] for r in common[alone:]]), np.zeros(OTHERS)])

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(counted)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, own, uncounted = [], [], []
            for text in batch["text"]:
                codes.noted = []
                at = np.fromiter(map(codes.__getitem__, (text.as_py() or "").split()), np.int64)
                ids.append(id_at[at].tobytes())
                own.append(float(log_count[at].sum()))
                uncounted.append(codes.noted)
            rows = pa.array(np.arange(row, row + len(ids)))
            row += len(ids)
            columns = [rows, batch["doc_id"], pa.array(ids, pa.binary()), pa.array(own, pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(uncounted, pa.list_(pa.string()))], ["row", "doc_id", "ids", "own", "uncounted"]
            )

    schema = "row long, doc_id long, ids binary, own double, uncounted array<string>"
    encoded = staged(docs.select("doc_id", "text").mapInArrow(to_ids, schema), "word_ids")

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(VOCABULARY, np.int64)
        for batch in batches:
            n += np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), np.uint16), minlength=VOCABULARY)
        yield pa.RecordBatch.from_pydict({"id": np.arange(VOCABULARY), "n": n})

    counts = np.ones(VOCABULARY)
    for r in encoded.select("ids").mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] += r["n"]
    return encoded, words, counts


def first_model(counts: np.ndarray, seed: int = 0) -> Model:
    """A model that predicts the word frequencies whatever the context."""
    by_class = counts.reshape(CLASSES, CLASS_WORDS)
    return {
        "context": np.random.default_rng(seed).normal(0, 0.1, (len(REACH), VOCABULARY + 1, HIDDEN)).astype(np.float32),
        "hidden_bias": np.full(HIDDEN, 0.1, np.float32),
        "class": np.zeros((HIDDEN, CLASSES), np.float32),
        "class_bias": np.log(by_class.sum(axis=1) / counts.sum()).astype(np.float32),
        "word": np.zeros((CLASSES, HIDDEN, CLASS_WORDS), np.float32),
        "word_bias": np.log(by_class / by_class.sum(axis=1, keepdims=True)).astype(np.float32),
    }


def with_edges(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents end to end with edge marks around each, and the positions of their words."""
    edge = np.full(max(REACH), EDGE, np.int64)
    flat = np.concatenate([edge, *(part for d in documents for part in (d, edge))])
    return flat, np.flatnonzero(flat != EDGE)


def turns(rows: np.ndarray, documents: list[np.ndarray], rounds: int) -> np.ndarray:
    """The round in which each position is masked, for documents end to end."""
    lengths = np.array([len(d) for d in documents], np.int64)
    first = np.cumsum(lengths) - lengths
    return (np.arange(lengths.sum()) + np.repeat(rows - first, lengths)) % rounds


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities, in place of the logits."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def log_softmax_at(logits: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Log-probability of one column in each row; overwrites the logits."""
    logits -= logits.max(axis=1, keepdims=True)
    picked = logits[np.arange(len(column)), column]
    return picked - np.log(np.exp(logits, out=logits).sum(axis=1))


def hidden(model: Model, flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = model["hidden_bias"] + sum(model["context"][k][flat[at + reach]] for k, reach in enumerate(REACH))
    return np.maximum(total, 0)


def by_class(target: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each class with the rows whose target word is in it, for sorted targets."""
    ends = np.searchsorted(target, np.arange(0, VOCABULARY + 1, CLASS_WORDS))
    return ((c, slice(ends[c], ends[c + 1])) for c in np.flatnonzero(np.diff(ends)))


def log_likelihood(model: Model, flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of the word at each position, given those around it."""
    order = np.argsort(flat[at], kind="stable")
    h, target = hidden(model, flat, at[order]), flat[at[order]]
    sorted_found = log_softmax_at(h @ model["class"] + model["class_bias"], target // CLASS_WORDS)
    for c, rows in by_class(target):
        sorted_found[rows] += log_softmax_at(h[rows] @ model["word"][c] + model["word_bias"][c], target[rows] % CLASS_WORDS)
    found = np.empty_like(sorted_found)
    found[order] = sorted_found
    return found


def train_step(model: Model, past: Model, flat: np.ndarray, at: np.ndarray) -> None:
    """One gradient step on some positions; ``past`` holds sums of squared gradients."""
    at = at[np.argsort(flat[at], kind="stable")]  # words of a class lie together
    h, target = hidden(model, flat, at), flat[at]
    grad = {name: np.zeros_like(model[name]) for name in ("word", "word_bias")}
    error = softmax(h @ model["class"] + model["class_bias"])
    error[np.arange(len(at)), target // CLASS_WORDS] -= 1
    error /= len(at)
    grad |= {"class": h.T @ error, "class_bias": error.sum(axis=0)}
    back = error @ model["class"].T
    for c, rows in by_class(target):
        error = softmax(h[rows] @ model["word"][c] + model["word_bias"][c])
        error[np.arange(len(error)), target[rows] % CLASS_WORDS] -= 1
        error /= len(at)
        grad["word"][c], grad["word_bias"][c] = h[rows].T @ error, error.sum(axis=0)
        back[rows] += error @ model["word"][c].T
    back *= h > 0
    grad["hidden_bias"] = back.sum(axis=0)
    for name, g in grad.items():
        past[name] += g * g
        model[name] -= STEP * g / (np.sqrt(past[name]) + 1e-8)
    columns = np.ascontiguousarray(back.T, np.float64)
    for k, reach in enumerate(REACH):  # rows of words that do not occur here have no gradient and stay
        around = flat[at + reach]
        g = np.stack([np.bincount(around, column, VOCABULARY + 1) for column in columns], axis=1).astype(np.float32)
        past["context"][k] += g * g
        model["context"][k] -= STEP * g / (np.sqrt(past["context"][k]) + 1e-8)


def documents_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids, np.uint16).astype(np.int64) for ids in batch["ids"].to_pylist()]


def packed(model: Model) -> bytes:
    return b"".join(model[name].astype(np.float32).tobytes() for name in sorted(model))


def unpacked(raw: bytes, like: Model) -> Model:
    flat, at, model = np.frombuffer(raw, np.float32), 0, {}
    for name in sorted(like):
        model[name] = flat[at : at + like[name].size].reshape(like[name].shape).copy()
        at += like[name].size
    return model


def train_round(encoded: DataFrame, model: Model, number: int, rounds: int) -> Model:
    """Train a copy of the model in every task and average the copies by their positions."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {name: value.copy() for name, value in model.items()}
        past = {name: np.full_like(value, 1e-6) for name, value in model.items()}
        rng = np.random.default_rng([number, TaskContext.get().partitionId()])
        trained = 0
        for batch in batches:
            documents = documents_of(batch)
            flat, positions = with_edges(documents)
            at = rng.permutation(positions[turns(batch["row"].to_numpy(), documents, rounds) == number])
            for i in range(0, len(at), BATCH):
                train_step(own, past, flat, at[i : i + BATCH])
            trained += len(at)
        if trained:
            yield pa.RecordBatch.from_pydict({"n": pa.array([trained], pa.int64()), "model": pa.array([packed(own)], pa.binary())})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = np.zeros(0), 0
        for batch in batches:
            for n, raw in zip(batch["n"].to_pylist(), batch["model"].to_pylist()):
                part = np.frombuffer(raw, np.float32) * float(n)
                total, weight = (total + part if weight else part), weight + n
        if weight:
            raw = (total / weight).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_pydict({"n": pa.array([weight], pa.int64()), "model": pa.array([raw], pa.binary())})

    schema = "n long, model binary"
    models = staged(encoded.select("row", "ids").mapInArrow(learn, schema), "trained_models")
    left = models.count()
    while left > 1:
        left = -(-left // FAN_IN)
        models = models.repartition(left).mapInArrow(average, schema)
    row = models.first()
    return unpacked(row["model"], model) if row else model


def score(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every document.

    The model is trained on the same documents. NULL, empty and blank texts have no words,
    a likelihood of 0 and no mean. Repeated rows get equal scores.
    """
    encoded, words, counts = encode(docs)
    model = first_model(counts)
    # Occurrences of each shared id, without the one that ``counts`` adds.
    log_total = np.log(np.maximum(counts - 1, 1))
    log_total[: VOCABULARY - OTHERS] = 0
    for number in range(rounds):
        model = train_round(encoded, model, number, rounds)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = documents_of(batch)
            flat, positions = with_edges(documents)
            parts = (positions[i : i + SCORED] for i in range(0, len(positions), SCORED))
            found = [log_likelihood(model, flat, at) - log_total[flat[at]] for at in parts]
            sums = np.concatenate([[0.0], np.cumsum(np.concatenate([np.zeros(0), *found]), dtype=np.float64)])
            lengths = np.array([len(d) for d in documents], np.int64)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(lengths), pa.array(sums[ends[1:]] - sums[ends[:-1]] + batch["own"].to_numpy())],
                ["row", "doc_id", "n_words", "log_likelihood"],
            )

    scored = encoded.select("row", "doc_id", "ids", "own").mapInArrow(
        judge, "row long, doc_id long, n_words long, log_likelihood double"
    )
    # A word that occurs once adds the logarithm of 1.
    rare = encoded.select("row", F.explode("uncounted").alias("word")).join(words.where("n > 1"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log("n")).alias("_rare"))
    scored = scored.join(rare, "row", "left").select(
        "doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("_rare", F.lit(0.0))).alias("log_likelihood")
    )
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document."""
    return score(load(spark, tables_dir, "documents"))
