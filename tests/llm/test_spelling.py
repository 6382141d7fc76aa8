"""Spelling variants against comparing all pairs of words, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bomforge.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(n, ratio=2):
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, its in near.items():
        best = min(its, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def made_up_words(seed, count, letters):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(count)}
    for w in rng.sample(sorted(words), count // 4):
        at = rng.randrange(len(w) + 1)
        words |= {w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at:], w[:at] + rng.choice(letters) + w[at + 1:]}
    return {w: rng.choice([1, 2, 3, 5, 8, 40, 10**10]) for w in sorted(words) if w}


@pytest.mark.parametrize(("letters", "most"), [("abé", 1024), ("abé", 3), ("abcdefghijÿ", 4)])
def test_variants_equal_comparing_all_pairs(monkeypatch, spark, letters, most):
    monkeypatch.setattr(spelling, "MOST_PAIRS", most)
    n = made_up_words(7, 300, letters)
    words = spark.createDataFrame([*n.items(), (None, 5)], "word string, n long").repartition(5)
    found = spelling.spelling_variants(words).collect()
    assert len(found) == len(n)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(n)


def test_pairs_are_found_once(monkeypatch, spark):
    monkeypatch.setattr(spelling, "MOST_PAIRS", 2)
    n = dict.fromkeys(["aaaa", "aaaaa", "aaa", "aaba", "abab", "a", "b", "ab", "zzzzaaaa", "zzzzaaab"], 1)
    found = [tuple(sorted((r.a, r.b))) for r in spelling.near_pairs(spark.createDataFrame([*n.items()], "word string, n long")).collect()]
    assert sorted(found) == sorted((a, b) for a in n for b in n if a < b and one_edit(a, b))


def test_words_of_texts_are_counted(spark):
    texts = ["Haus haus HAUS, Häuser ÄHREN ährenÄ x1y", None, "", "haus\nhaus2haus", "ĀĀĀ"] * 2
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "id long, text string, word string")
    plain = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")))
    found = {r.word: r.n for r in spelling.word_counts(docs, least_chars=3, least_count=2).collect()}
    assert found == {w: n for w, n in plain.items() if len(w) >= 3 and n >= 2}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
