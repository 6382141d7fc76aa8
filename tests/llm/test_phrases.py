"""Collocations against plain counting of all phrases, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bomforge.llm import phrases

DOCS = "doc_id long, text string, lang string, n string"


def plain_collocations(rows, least, most, percent):
    f, n = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                f.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    often = {p: c for p, c in f.items() if len(p[1]) > 1 and c >= least}
    out = {}
    for (lang, p), a in often.items():
        if any(len(q) > len(p) and l2 == lang and 100 * b >= percent * a and any(q[i:i + len(p)] == p for i in range(len(q)))
               for (l2, q), b in often.items()):
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], n[lang]))
    return {(lang, rank): (p.decode(), -a, l, r, total, -score) for lang, its in out.items()
            for rank, (score, a, p, l, r, total) in enumerate(sorted(its)[:most], 1)}


def made_up_rows():
    # Made-up texts in which some phrases recur.
    rng = random.Random(5)
    words = ["the", "of", "New", "york", "city", "é", "x\x00y", "𝒳", "q", "r", "s", "(t)"]
    def text():
        out = []
        for _ in range(rng.randint(0, 40)):
            out.append(rng.choice(["new york city", "the quick  brown\tfox", "one two three four five six", *words]))
            out.append(rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ;", "\r\n"]))
        return "".join(out)
    rows = [(i, text(), rng.choice(["de", "en", "en", None, "und", ""]), "x") for i in range(250)]
    return [*rows, (900, None, "en", ""), (901, "", "xx", ""), (902, " . \n", "en", ""), (903, "q r " * 9000, "en", ""), rows[0]]


@pytest.mark.parametrize(("part", "held", "percent"), [(1 << 19, 4_000_000, 100), (300, 50, 60)])
def test_collocations_equal_plain_counting(monkeypatch, spark, part, held, percent):
    monkeypatch.setattr(phrases, "PART_BYTES", part)
    monkeypatch.setattr(phrases, "HELD_PRINTS", held)
    rows = made_up_rows()
    found = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(3), 15, 20, percent)
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found.collect()} == plain_collocations(
        rows, 15, 20, percent)
    assert phrases.collocations(found.select("lang", F.col("phrase").alias("text")).limit(0)).count() == 0


def test_colliding_fingerprints_are_told_apart(monkeypatch, spark):
    """With fingerprints of three bits nearly all phrases collide."""
    plain = phrases.Part.prints
    monkeypatch.setattr(phrases.Part, "prints", lambda self, at, words: plain(self, at, words) & np.uint64(7))
    rows = made_up_rows()[:60]
    texts = spark.createDataFrame(rows, DOCS).select(F.coalesce("lang", F.lit("und")).alias("language"),
                                                    F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    class All:
        def has(self, prints):
            return np.ones(len(prints), dtype=bool)

    # The workers get the weakened class with the task.
    batch = texts.toArrow().combine_chunks().to_batches()[0]
    counted = Counter()
    monkeypatch.setattr(phrases, "Marked", All)
    for row in phrases.phrases_of(batch, [All()] * 5).to_pylist():
        counted[row["language"], row["phrase"]] += row["count"]
    expected = Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update((lang if lang is not None else "und", " ".join(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    assert counted == expected


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 10**15 + 7, 10**16 + 3, 10**15 + 9, 10**15 + 11
    row = spark.createDataFrame([(a, l, r, n)], "a long, l long, r long, n long").select(phrases.score_of("a", "l", "r", "n").alias("s")).first()
    assert row.s == 1000 * a * n // (l * r)
