"""Language identification by multilingual mixture inference.

A text is a sequence of short segments, each written in one language. Byte trigrams give
each segment a likelihood under every known language. Expectation-maximisation then
estimates the shares of the languages in the document, and a likelihood penalised per
language picks how many languages the document really has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from orthoplex.llm.common import load, with_own_columns

UNKNOWN = "und"
# Trigrams are hashed to this many buckets, and counted in segments of this many.
BUCKETS = 1 << 16
SEGMENT = 64
SMOOTHING = 0.5
EM_ROUNDS = 12
# Log-likelihood that each language beyond the first must add, times the log of the segments.
PENALTY = 4.0
# Segments whose likelihoods are in memory at once, for each task.
BLOCK = 1 << 13

SHARES = ArrayType(StructType().add("lang", StringType()).add("share", DoubleType()))
ADDED = (
    StructType().add("lang_pred", StringType()).add("score", DoubleType()).add("lang_shares", SHARES).add("fit", DoubleType())
)
# A text in a learned language has trigrams that are likelier than any drawn at random.
LEAST_FIT = -np.log(BUCKETS)

# Bytes of ASCII characters other than letters count as spaces.
_SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased text, one per byte."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(_SPACED) + b" "
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, bucket, n)`` for the texts of one task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if lang not in counts:
                counts[lang] = np.zeros(BUCKETS, np.int64)
            counts[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
    for lang, n in counts.items():
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": seen.astype(np.int32), "n": n[seen]})


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-probabilities, from all labelled texts.

    The driver receives one number per language and bucket.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = known.mapInArrow(count_trigrams, "lang string, bucket int, n long")
    table = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(table["lang"].unique())
    n = np.full((BUCKETS, len(langs)), SMOOTHING)
    n[table["bucket"], [langs.index(x) for x in table["lang"]]] += table["n"]
    return langs, np.log(n / n.sum(axis=0)).astype(np.float32)


def segment_scores(grams: list[np.ndarray], model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihoods of all segments of some texts, and each text's first segment."""
    lengths = np.array([-(-len(g) // SEGMENT) for g in grams])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    padded = np.full(starts[-1] * SEGMENT, BUCKETS, np.int32)
    for g, at in zip(grams, starts):
        padded[at * SEGMENT : at * SEGMENT + len(g)] = g
    step = BLOCK * SEGMENT
    sums = [
        model[padded[i : i + step]].reshape(-1, SEGMENT, model.shape[1]).sum(axis=1) for i in range(0, len(padded), step)
    ]
    return np.concatenate(sums).astype(np.float64), starts[:-1]


def mixture(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Share of each language in each text; languages outside the chosen set get 0."""
    n = np.diff(np.append(starts, len(scores)))
    text = np.repeat(np.arange(len(starts)), n)
    peak = scores.max(axis=1, keepdims=True)
    likely = np.exp(scores - peak)

    def fit(shares: np.ndarray, rows: np.ndarray, first: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(EM_ROUNDS):
            part = rows * shares[owner]
            part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-300)
            shares = np.add.reduceat(part, first) / np.bincount(owner)[:, None]
        fitted = np.log(np.maximum((rows * shares[owner]).sum(axis=1), 1e-300))
        return shares, np.add.reduceat(fitted, first)

    langs = scores.shape[1]
    shares, _ = fit(np.full((len(starts), langs), 1 / langs), likely, starts, text)
    order = np.argsort(-shares, axis=1, kind="stable")
    best = np.zeros_like(shares)
    best[np.arange(len(starts)), order[:, 0]] = 1
    value = np.add.reduceat((scores - peak)[np.arange(len(scores)), order[text, 0]], starts)
    for size in range(2, langs + 1):
        # Only texts in which the next language holds a segment's worth can gain by it.
        open_texts = np.flatnonzero(shares[np.arange(len(starts)), order[:, size - 1]] * n >= 0.5)
        if not len(open_texts):
            break
        rows = np.isin(text, open_texts)
        owner = np.searchsorted(open_texts, text[rows])
        first = np.concatenate([[0], np.cumsum(n[open_texts])[:-1]])
        begin = np.zeros((len(open_texts), langs))
        np.put_along_axis(begin, order[open_texts, :size], 1 / size, axis=1)
        fitted, gain = fit(begin, likely[rows], first, owner)
        gain -= PENALTY * (size - 1) * np.log1p(n[open_texts])
        better = gain > value[open_texts]
        best[open_texts[better]] = fitted[better]
        value[open_texts[better]] = gain[better]
    return best


def identify(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share), ``lang_shares`` and ``fit`` to every document.

    ``fit`` is the mean log-probability of a trigram, with each segment in its likeliest language.

    Texts that are NULL or hold no letter get ``und`` with score 0, as do all texts when no
    language was learned. Ties go to the language that sorts first. Each row is judged on
    its own, so repeated rows get equal results.
    """
    columns = [c for c in docs.columns if c not in ADDED.names]
    padded = np.vstack([model, np.zeros((1, len(langs)), np.float32)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found: list[tuple] = [(UNKNOWN, 0.0, [], None)] * len(texts)
            waiting: list[tuple[int, np.ndarray]] = []
            held = 0
            for i, text in enumerate([*texts, None]):
                if text is not None and langs and any(map(str.isalpha, text)):
                    waiting.append((i, trigrams(text)))
                    held += len(text)
                if waiting and (held > BLOCK * SEGMENT or i == len(texts)):
                    scores, starts = segment_scores([g for _, g in waiting], padded)
                    fits = np.add.reduceat(scores.max(axis=1), starts)
                    for (at, grams), row, fit in zip(waiting, mixture(scores, starts), fits):
                        top = int(row.argmax())
                        held_langs = [{"lang": langs[k], "share": float(row[k])} for k in np.flatnonzero(row > 0)]
                        found[at] = (langs[top], min(float(row[top]), 1.0), held_langs, float(fit) / len(grams))
                    waiting, held = [], 0
            kept = [batch[c] for c in columns]
            new = [pa.array([f[k] for f in found], field.type) for k, field in enumerate(to_arrow_schema(ADDED))]
            yield pa.RecordBatch.from_arrays([*kept, *new], [*columns, *ADDED.names])

    docs = docs.select(*columns)
    return docs.mapInArrow(judge, StructType([*docs.schema.fields, *ADDED.fields]))


def held_out_part():
    """True for the fifth of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = load(spark, tables_dir, "documents")
    langs, model = learn(docs.where(~held_out_part()))
    return identify(docs.select("doc_id", held_out_part().alias("held_out"), "text"), langs, model).drop("text")


def in_known_language(docs: DataFrame) -> DataFrame:
    """Documents written in learned languages, however many share the text.

    Texts without a letter go, and so do those whose trigrams the learned languages explain no better
    than chance, as in a language that no label names.
    """
    langs, model = learn(docs.where(~held_out_part()))
    known = lambda df: identify(df, langs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("fit") > LEAST_FIT))
    return with_own_columns(docs, ["text"], known)
