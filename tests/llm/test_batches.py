"""Corpus operators hold a bounded number of texts at a time, whatever the size of the batches they are given."""

import pyarrow as pa

from orthoplex.llm.shingle_join import MOST_WORDS, TEXTS_AT_ONCE, Shingler, small_batches


def test_small_batches_keep_all_rows_in_order():
    sizes = [3 * TEXTS_AT_ONCE + 1, 0, 1]
    given = [pa.RecordBatch.from_pydict({"n": list(range(size))}) for size in sizes]
    parts = list(small_batches(iter(given)))
    assert max(part.num_rows for part in parts) == TEXTS_AT_ONCE
    assert [n for part in parts for n in part["n"].to_pylist()] == [n for size in sizes for n in range(size)]


def test_a_shingler_forgets_words_and_keeps_its_results():
    shingles_of = Shingler(3)
    before = shingles_of("one two three four")
    shingles_of(" ".join(map(str, range(MOST_WORDS + 1))))
    assert (shingles_of("one two three four") == before).all()
    assert len(shingles_of.known) <= 4
