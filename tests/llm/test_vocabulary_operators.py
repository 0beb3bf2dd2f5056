"""Spelling variants, source divergence and quality scores against plain Python versions, with odd rows."""

import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from orthoplex.llm import quality_classifier, source_divergence, spelling_variants

DOCS = "doc_id long, text string, lang string, source string, n_chars long, word string, score string, n string"


def docs_of(spark, rows):
    """Documents from ``(text, lang, source)``, with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, *r, len(r[0] or ""), "x", "x", "x") for i, r in enumerate(rows)], DOCS)


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_spelling_groups(texts):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    runs = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    form, near_count = {}, {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if one_letter_apart(w, v))
        near_count[w] = len(near)
        form[w] = near[0][1] if near and -near[0][0] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, near_count[w], words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("page", [2048, 3])
def test_spelling_groups_equal_comparing_all_words(spark, monkeypatch, page):
    monkeypatch.setattr(spelling_variants, "PAGE", page)  # small pages split every half that words share
    rng = np.random.default_rng(page)
    words = ["settlement", "Überprüfung", "accommodate", "aaaaaaa", "abababab", "xyzzyxyz", "l÷ngwor×d"]
    letters = list("abelmnstzéÿ")
    for _ in range(150):  # made-up misspellings, some of misspelt words
        w = list(words[rng.integers(len(words))])
        at = rng.integers(len(w))
        w[at : at + rng.integers(2)] = [rng.choice(letters)] * int(rng.integers(2))
        words.append("".join(w))
    texts = [" ".join([w] * int(10 ** rng.uniform(0, 3))) for w in words]
    texts += [None, "", "  ", "short", "letterİruns\U0001f600letterruns", "w" * 5000, "w" * 5001, texts[0], texts[0]]
    got = spelling_variants.spelling_groups(docs_of(spark, [(t, "en", "s") for t in texts])).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == plain_spelling_groups(texts)
    assert len(got) == len({r.word for r in got})


def test_no_words_give_no_spelling_groups(spark):
    assert spelling_variants.spelling_groups(docs_of(spark, [(None, None, None), ("ab cd", "en", "s")])).count() == 0
    assert spelling_variants.spelling_groups(docs_of(spark, [])).count() == 0


def plain_divergence(rows, least_docs, most_terms):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    result = set()
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in holders[lang].items() if n >= least_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        groups_and_all = groups | {None: sum(groups.values(), Counter())}
        p = {}
        for s, c in groups_and_all.items():
            total = sum(c[t] for t in kept)
            p[s] = {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for s, c in groups.items():
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, p[s][t] - p[None][t]) for t in kept if c[t] and p[s][t] > p[None][t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, most_terms)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                result |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return result


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_divergence_equals_counting_in_python(spark, digest_bits):
    rng = np.random.default_rng(3)  # with 4 bits, many terms share each digest
    words = [f"{a}{b}" for a in ("The", "of", "été", "naïve", "漢", "x") for b in string.ascii_letters[:12]]
    rows = []
    for i in range(300):
        lang, source = ("en", "de", None, "")[i % 4], (None, "", "web", "book", "news")[int(rng.integers(5)) * (i % 3 > 0)]
        picked = rng.choice(words, int(rng.integers(0, 40)), p=np.arange(1, len(words) + 1) / (len(words) * (len(words) + 1) / 2))
        rows.append((" ".join(picked) + "\x1c1,2", lang, source))
    rows += [(None, "en", "none"), ("", "fr", "alone"), ("rare", "fr", "other"), rows[0], rows[0], ("long " * 20_000, "de", "web")]
    got = source_divergence.divergence(docs_of(spark, rows), least_docs=12, most_terms=7, digest_bits=digest_bits)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, 12, 7)
    assert {r[2] for r in found} == {"pair", "term"}


def test_divergence_of_no_documents(spark):
    assert source_divergence.divergence(docs_of(spark, [])).count() == 0


def test_quality_of_held_out_texts(spark):
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("aeiourstln"), int(rng.integers(2, 8))))
    texts, labels = [], []
    for i in range(240):
        words = [word() for _ in range(int(rng.integers(20, 60)))]
        labels.append(i % 2)
        # Made-up junk: marks after each word, or one word over and over.
        texts.append(" ".join(words) if i % 2 else " ".join(w + "$$" for w in words) if i % 4 else " ".join(words[:1] * 40))
    half = docs_of(spark, [(t, "en", "s") for t in texts[:120]])
    known = half.join(spark.createDataFrame(list(enumerate(labels[:120])), "doc_id long, label int"), "doc_id")
    model = quality_classifier.learn(known)
    odd = [None, "", "  ", "x", "\U0001f600" * 300_000, "word " * 300_000]
    judged = quality_classifier.judge(docs_of(spark, [(t, "en", "s") for t in [*texts[120:], *odd, *odd]]), *model)
    scores = [r.score for r in judged.orderBy("doc_id").collect()]
    right = [(s >= 0.5) == bool(y) for s, y in zip(scores, labels[120:])]
    assert np.mean(right) > 0.95
    assert all(0 <= s <= 1 for s in scores) and scores[120:126] == scores[126:]
    assert scores[120] == scores[121] and "word" in judged.columns and "text" not in judged.columns


def test_quality_without_labels_is_one_half(spark):
    docs = docs_of(spark, [("some text", "en", "s"), (None, None, None)])
    model = quality_classifier.learn(docs.where("false").selectExpr("doc_id", "text", "1 as label"))
    assert [r.score for r in quality_classifier.judge(docs, *model).collect()] == [0.5, 0.5]
