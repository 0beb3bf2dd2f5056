"""Grouping the spelling variants of a vocabulary with a bit-sliced position index.

Two words one letter apart agree on their first or on their last half, so only words that
share a half meet. Those that meet form an index with one bitset per position and letter: a
bit for each word that has the letter there. Reading a word letter by letter, one bitset
holds the words without an error so far, and others those with one error, in which
positions are shifted by one after an extra letter. Each step treats 64 words at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthoplex.llm.common import staged

LEAST_LENGTH = 7
LEAST_COUNT = 2
# A near word is the usual form when it is this many times as frequent.
DOMINANCE = 10
# Words compared at once. Words that share a half and are more than this meet page by page.
PAGE = 2048
# Bytes of a text that are split at once.
STRETCH = 1 << 22
# Distinct words that a task counts before it hands them on.
COUNTED = 1_000_000

# Latin-1 letters, as the runs of [A-Za-zÀ-ÿ]; only A to Z are lower-cased.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str) -> Iterator[list[bytes]]:
    """Lower-cased letter runs of a text in Latin-1, one stretch of the text after another."""
    raw = text.encode("latin-1", "replace").translate(_LETTERS)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + STRETCH)
        end = len(raw) if end < 0 else end
        yield raw[start:end].split()
        start = end


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of the letter runs in all texts that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            kept = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= least_length}
            counts.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(kept, pa.string()), "n": pa.array(kept.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                for words in letter_runs(text.as_py() or ""):
                    counts.update(words)
                if len(counts) > COUNTED:
                    yield rows()
        yield rows()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def set_bits(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and position of every bit that is set in rows of 64-bit words."""
    row, at = np.nonzero(bits)
    found, place = np.nonzero(np.unpackbits(bits[row, at].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[found], at[found] * 64 + place


def near_pairs(letters: np.ndarray, size: int, half: int, front: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words with one letter inserted, deleted or replaced, in both directions.

    ``letters`` has a row for each word of ``size`` or ``size + 1`` letters, with 0 after the
    end. Pairs of two longer words are left out. With ``front``, pairs agree on the first
    ``half`` letters, else they do not.
    """
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    padding = np.zeros((len(alphabet), -len(letters) % 64), bool)

    def bitsets(marks: np.ndarray) -> np.ndarray:
        return np.packbits(np.hstack([marks, padding[: len(marks)]]), axis=1, bitorder="little").view(np.uint64)

    def with_letter(place: int) -> np.ndarray:
        return bitsets(codes[:, place] == np.arange(len(alphabet))[:, None])

    longer = letters[:, size] > 0
    short = np.flatnonzero(~longer)
    ends_here, ends_later = bitsets(np.stack([~longer, longer]))
    exact = np.full((len(short), len(ends_here)), ~np.uint64(0))
    replaced, extra = np.zeros_like(exact), np.zeros_like(exact)
    here = with_letter(0)
    for place in range(size):
        after = with_letter(place + 1)
        letter = codes[short, place]
        same = here[letter]
        replaced = (replaced & same) | (exact & ~same)
        extra = (extra | exact) & after[letter]
        exact &= same
        here = after
        if place == half - 1:
            agreed = exact.copy() if front else ~exact
    a, b = set_bits(replaced & ends_here & agreed)
    c, d = set_bits((extra | exact) & ends_later & agreed)
    return np.concatenate([short[a], short[c], d]), np.concatenate([b, d, short[c]])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every word in groups that share a half: how many, and the most frequent one."""
    for batch in batches:
        kinds = np.stack([batch["size"].to_numpy(), batch["front"].to_numpy(zero_copy_only=False)])
        for size, front in np.unique(kinds, axis=1).T:
            rows = np.flatnonzero((kinds[0] == size) & (kinds[1] == front))
            members = batch["members"].take(pa.array(rows))
            held = np.diff(members.offsets.to_numpy())
            # Whole groups lie together in an index, as many as fit.
            for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(np.cumsum(held) // PAGE)) + 1):
                taken = members.take(pa.array(part)).flatten()
                group = np.repeat(part, held[part])
                word = np.array([w.encode("latin-1") for w in taken.field("word").to_pylist()], f"S{size + 1}")
                n, page = taken.field("n").to_numpy(), taken.field("page").to_numpy()
                # The most frequent words come first, so the first near word is the best one.
                order = np.lexsort((word, -n))
                word, n, page, group = word[order], n[order], page[order], group[order]
                letters = word.view(np.uint8).reshape(len(word), size + 1)
                a, b = near_pairs(letters, int(size), (int(size) - 1) // 2, bool(front))
                one_page = batch["one_page"].to_numpy(zero_copy_only=False)[rows][group[a]]
                met = (group[a] == group[b]) & (one_page | (page[a] != page[b]))
                a, b = a[met], b[met]
                best = np.full(len(word), len(word))
                np.minimum.at(best, a, b)
                found = np.flatnonzero(best < len(word))
                text = [w.decode("latin-1") for w in word.tolist()]
                yield pa.RecordBatch.from_pydict(
                    {
                        "word": pa.array([text[i] for i in found], pa.string()),
                        "n_near": np.bincount(a, minlength=len(word))[found],
                        "near": pa.array([text[i] for i in best[found]], pa.string()),
                        "near_count": n[best[found]],
                    }
                )


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, n_near, near, near_count`` of each word with near words; ``near`` is the most frequent one."""
    length = F.char_length("word")
    sizes = F.when(length > least_length, F.array(length, length - 1)).otherwise(F.array(length))
    half = F.expr("(size - 1) div 2").cast("int")
    halves = F.array(
        F.struct(F.lit(True).alias("front"), F.left("word", half).alias("shared")),
        F.struct(F.lit(False).alias("front"), F.right("word", half).alias("shared")),
    )
    keyed = words.select("word", "n", F.explode(sizes).alias("size")).select("word", "n", "size", F.inline(halves))
    key = ["size", "front", "shared"]
    crowded = keyed.groupBy(*key).count().where(F.col("count") > PAGE)
    crowded = staged(crowded.select(*key, F.ceil(F.col("count") / PAGE).alias("pages")), "crowded_halves")
    # Every two pages of a crowded half meet in a group of their own.
    pages = F.coalesce("pages", F.lit(1))
    paged = keyed.join(crowded, key, "left").withColumn("page", F.pmod(F.xxhash64("word"), pages))
    seated = paged.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pages - 1)))
    groups = (
        seated.groupBy(*key, F.least("page", "other").alias("low"), F.greatest("page", "other").alias("high"))
        .agg(F.collect_list(F.struct("word", "n", "page")).alias("members"))
        .where(F.size("members") > 1)
        .select("size", "front", (F.col("low") == F.col("high")).alias("one_page"), "members")
    )
    found = groups.mapInArrow(compare, "word string, n_near long, near string, near_count long")
    best = F.min(F.struct((-F.col("near_count")).alias("fewer"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.fewer")).alias("near_count")
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that forms lead to from each word that has one.

    ``forms`` has ``word, form, form_n``. A form is ``DOMINANCE`` times as frequent as its word,
    so the largest count bounds the steps, and each round doubles those already taken.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    steps = int(math.log(most, DOMINANCE)) + 1
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = staged(
            reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots"
        )
    return reached


def spelling_groups(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of the vocabulary of ``docs``.

    Words are runs of Latin letters, with A to Z lower-cased, of at least ``LEAST_LENGTH``
    letters and ``LEAST_COUNT`` occurrences. ``form`` is a word's most frequent near word (ties:
    the first in code-point order) if that is ``DOMINANCE`` times as frequent, else NULL.
    ``root`` is where forms lead in the end, the word itself without one. NULL and empty texts
    add no words; repeated rows count each time; only the column ``text`` is read.
    """
    words = staged(word_counts(docs), "vocabulary")
    usual = F.col("near_count") >= DOMINANCE * F.col("n")
    described = staged(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("near")).alias("form"),
            F.when(usual, F.col("near_count")).alias("form_n"),
        ),
        "word_forms",
    )
    found = roots(described.where("form is not null"))
    return described.join(found, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
