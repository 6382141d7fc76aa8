"""Quality rules and host verdicts against plain versions, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bomforge.llm import hosts

DOCS = "doc_id long, text string, source string, n_words string"


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def made_up_texts():
    rng = random.Random(3)
    words = ["a", "b", "né", "x#", "|", "𝒳y", "long-word", "\x1c", "\xa0"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t", "\r\n", " \n"]) for _ in range(rng.randint(0, 60)))
             for _ in range(150)]
    return [*texts, None, "", " \n ", "\n\n", "same line\nsame line\nsame line", "a b c d e a b c d e", "a a a a a a",
            " ".join(rng.choices(words, k=30_000)), "one two three four", "five"]


@pytest.mark.parametrize("part", [1 << 20, 50])
def test_measures_equal_plain_counting(monkeypatch, spark, part):
    monkeypatch.setattr(hosts, "PART_BYTES", part)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, f"h{i % 4}" if i % 9 else None, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in hosts.judge_documents(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r, plain = found[i], plain_measures(text)
        assert tuple(r[m] for m in hosts.MEASURES) == plain, text
        assert r.base_failed == (plain[0] < 10 or 100 * plain[4] > 20 * plain[0])
        assert not (r.base_failed and r.kept)
        assert (r.host_failures is None) == (r.host is None) and (r.host or r.kept != r.base_failed)
    assert hosts.judge_documents(docs.limit(0)).count() == 0


def test_bad_hosts_are_judged_strictly(spark):
    good = "This is a plain sentence with more than ten words in it, number {}."
    odd = good + " ## ** $$ %%"
    bad = "too short"
    def host(name, *counts):
        return [(0, text.format(k), name, "") for text, n in zip((good, odd, bad), counts, strict=True) for k in range(n)]
    rows = [*host("clean", 900, 20, 0), *host("spam", 10, 40, 150), *host("mixed", 50, 2, 1), *host(None, 1, 1, 1)]
    found = Counter()
    for r in hosts.judge_documents(spark.createDataFrame(rows, DOCS).repartition(5)).collect():
        found[r.host, r.n_symbols > 0, r.n_words < 10, r.kept] += 1
    assert found == {
        ("clean", False, False, True): 900, ("clean", True, False, True): 20,
        ("spam", False, False, True): 10, ("spam", True, False, False): 40, ("spam", False, True, False): 150,
        ("mixed", False, False, True): 50, ("mixed", True, False, True): 2, ("mixed", False, True, False): 1,
        (None, False, False, True): 1, (None, True, False, True): 1, (None, False, True, False): 1}


def test_one_document_does_not_make_a_host_bad(spark):
    text = "This is a plain sentence with more than ten words in it, number {}. {}"
    rows = [(0, text.format(k, "## ** $$" if k < h % 3 else ""), f"h{h}", "") for h in range(12) for k in range(20)]
    found = hosts.judge_documents(spark.createDataFrame([*rows, (1, text.format(0, "## ** $$"), "new", "")], DOCS))
    new = found.where("host = 'new'").first()
    assert new.kept and 0.04 < new.host_failures < 0.3


def test_prior_follows_how_much_hosts_differ(spark):
    def prior(rows):
        return hosts.beta_prior(spark.createDataFrame(rows, "docs long, failed long"))
    apart, alike = prior([(100, 2), (100, 90), (100, 5), (100, 97)]), prior([(100, 10), (100, 11), (100, 9), (100, 10)])
    assert sum(apart) < 3 and sum(alike) > 100
    assert alike[0] / sum(alike) == pytest.approx(0.1, abs=0.01)
    assert prior([]) == (1, 1) and all(x > 0 for x in prior([(1, 0)]) + prior([(5, 5), (7, 7)]))
