"""The corpus operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from bomforge.llm import chat, merkle, mixing, packing, quality, repeats, shards, simhash, suffixes, urls, vectors
from bomforge.llm.components import connected_components
from bomforge.llm.tokens import ChunkIds

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts(seed=1, count=60):
    """Random words; some texts copy others in part or whole, and some are odd."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 150))) for _ in range(count)]
    for _ in range(count // 3):
        a, b = rng.randrange(count), rng.randrange(count)
        cut = rng.randint(0, len(texts[a]))
        texts[b] = texts[b][:rng.randint(0, 80)] + texts[a][cut:] + texts[b][-30:]
    long = " ".join(rng.choices(words, k=5000))
    return [*texts, None, "", " \n\t ", "one", texts[3], texts[3], long, long[:9000] + "!" + long[9000:]]


def documents(spark, texts):
    return spark.createDataFrame(
        [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)], DOCS)


def without_rows(spark):
    return spark.createDataFrame([], DOCS)


# -- tokens and packing -------------------------------------------------------
def test_chunked_ids_equal_the_tokenizers_own(tokenizer_file):
    from tokenizers import Tokenizer

    own, ids = Tokenizer.from_file(tokenizer_file), ChunkIds(tokenizer_file)
    texts = ["It's A Test, isn't it?!  x2 3.14", "Ça — l'été…, naïve 你好。世界!", "<|endoftext|> <|ENDOFTEXT|>a<|endoftext|>",
             "ét́. .̈a", "tab\tnew\nline\x1cgroup x\xa0y", "", "ΑΣ ΣΑΣ.", "a" * 500, "№5½², _x_"]
    for text in texts:
        expected = own.encode(text, add_special_tokens=False).ids + [0]
        assert np.frombuffer(ids.document(text.encode(), 0), "<u4").tolist() == expected, text


@pytest.mark.parametrize("high", [4, 9, 30, 60, 100])
def test_packing_keeps_every_length_and_beats_best_fit(high):
    rng = random.Random(high)
    lengths = [rng.randint(1, high) for _ in range(200)]
    bins = packing.complete_bins(lengths, 100)
    assert Counter(n for b in bins for n in b) == Counter(lengths)
    assert max(map(sum, bins)) <= 100
    assert -(-sum(lengths) // 100) <= len(bins) <= len(packing.best_fit_decreasing(lengths, 100))


def test_search_finds_a_packing_that_best_fit_misses():
    lengths = [44, 28, 28, 37, 37, 26, 50, 50, 33, 33, 34]
    assert len(packing.complete_bins(lengths, 100)) == 4


def test_documents_are_packed_whole(spark, tokenizer_file):
    texts = made_up_texts()
    rows = packing.pack_documents(documents(spark, texts), tokenizer_file, capacity=256).collect()
    ids = ChunkIds(tokenizer_file)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert sorted(by_doc) == list(range(len(texts)))
    for i, text in enumerate(texts):
        data, at = ids.document((text or "").encode(), 0), 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(data[4 * at:4 * (at + r.length)]))
            at += r.length
        assert 4 * at == len(data)
    for its in by_sequence.values():
        at = 0
        for r in sorted(its, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert packing.pack_documents(without_rows(spark), tokenizer_file).count() == 0


def test_blocks_get_their_share_of_every_length(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 500)
    lengths = spark.range(0, 4000, numPartitions=4).select("id", F.when(F.rand(3) < 0.5, 1500).otherwise(548).alias("length"))
    rows = packing.pack(lengths, 2048).collect()
    assert sorted(r.id for r in rows) == list(range(4000))
    long = sum(r.length == 1500 for r in rows)
    fewest = long + max(0, -(-(4000 - 2 * long) // 3))
    assert len({r.sequence_id for r in rows}) <= fewest + 4 * 8


# -- token shards -------------------------------------------------------------
def test_shards_hold_every_token_once(spark, tokenizer_file, tmp_path):
    texts = made_up_texts()
    found = shards.write_in_training_order(documents(spark, texts), tokenizer_file, f"file://{tmp_path}/out", 64, key=3).collect()
    assert sorted(r.place for r in found) == list(range(len(found)))
    ids, read = ChunkIds(tokenizer_file), Counter()
    for r, data in zip(sorted(found, key=lambda r: r.place), shards.read_from(f"{tmp_path}/out", 0, len(found), 64), strict=True):
        assert zlib.crc32(data.tobytes()) == r.ids_crc32
        read.update(data[:r.n_tokens].tolist())
    assert read == Counter(i for t in texts for i in np.frombuffer(ids.document((t or "").encode(), 0), "<u4").tolist())
    assert {i for r in found for i in r.documents} == set(range(len(texts)))
    assert {r.file for r in found} == {f"file://{tmp_path}/out/shard-00000000.bin"}
    later = next(iter(shards.read_from(f"{tmp_path}/out", 7, 1, 64)))
    assert zlib.crc32(later.tobytes()) == next(r.ids_crc32 for r in found if r.place == 7)
    assert shards.write_in_training_order(without_rows(spark), tokenizer_file, f"file://{tmp_path}/none").count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000])
def test_training_order_is_a_permutation(count):
    orders = [shards.permuted(np.arange(count), count, key).tolist() for key in (1, 2)]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(count))
    assert count < 17 or orders[0] != orders[1]


# -- SimHash ------------------------------------------------------------------
def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    found = {i: i for i in ids}
    while True:
        new = {i: min([found[i], *(found[j] for j in ids if linked(i, j))]) for i in ids}
        if new == found:
            return found
        found = new


@pytest.mark.parametrize("small", [32, 2])
def test_near_duplicates_equal_comparing_all_pairs(spark, monkeypatch, small):
    monkeypatch.setattr(simhash, "SMALL_GROUP", small)
    texts = made_up_texts(5) + ["a b c d e f g h"] * 3
    prints = [plain_fingerprint(t, 4) for t in texts]
    expected = smallest_reachable(range(len(texts)), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    docs = documents(spark, texts)
    rows = simhash.near_duplicates(docs, 4, 4).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in range(len(texts))}
    kept = simhash.one_of_each(docs, 4, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash.near_duplicates(without_rows(spark), 4, 4).count() == 0


def test_one_row_stays_of_repeated_rows_and_null_ids(spark, tmp_path):
    # Made-up texts; rows 1 and None occur several times, and some texts under both kinds of id.
    rng = random.Random(11)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(90)) for _ in range(4))
    rows = [(1, a), (1, a), (1, a), (None, b), (None, b), (2, c), (None, c), (3, c), (None, d)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCS).repartition(3)
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(1, a), (0, b), (2, c), (0, d)])


def test_stages_keep_all_columns_and_go_on_where_they_stopped(spark, tmp_path, monkeypatch):
    # Made-up documents with columns named like the stages' own.
    rng = random.Random(13)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(90)), "en", "s", 1, "a", "b", "c", "d", "e")
            for i in range(20)]
    names = ["_size", "_row", "score", "a.b", "row"]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", `{n}` string" for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    stages = corpus_pipeline.STAGES
    def fail(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("mixed sources", fail), stages[4]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*[(name, fail) for name, _ in stages[:3]], *stages[3:]])
    placed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    kept = spark.read.parquet(f"{tmp_path}/run/4-mixed-sources")
    assert kept.columns == docs.columns
    assert {tuple(r[n] for n in names) for r in kept.collect()} == {("a", "b", "c", "d", "e")}
    assert {r.doc_id for r in placed.collect()} == {r.doc_id for r in kept.collect()} == set(range(20))


def test_groups_shared_out_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 3)
    bits = [k << 3 for k in range(12)]
    blocks = spark.createDataFrame([(0, 0, b) for b in bits], "pair int, block long, bits long")
    dealt = simhash.share_out(blocks, ["pair", "block"])
    groups = {}
    for r in dealt.collect():
        groups.setdefault(r.part, set()).add(r.bits)
    assert all(any({a, b} <= g for g in groups.values()) for a in bits for b in bits)
    assert max(map(len, groups.values())) < len(bits)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (40, 100), (3, 2), (2, 3)], "a long, b long").repartition(6)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {3: 2} | {i: 7 for i in range(8, 40)} | {i: 40 for i in range(100, 161)}


# -- chat ---------------------------------------------------------------------
def plain_cost(roles):
    """The cheapest repair by trying every labelling and merge."""
    best, states = None, {0: 0.0}
    for role in roles:
        new = {}
        for state, cost in states.items():
            for (before, after), (price, _, _) in chat.STEPS[chat.known(role)].items():
                if before == state:
                    new[after] = min(new.get(after, 1e9), cost + price)
        states = new
    best = min(cost + chat.END_COST[state] for state, cost in states.items())
    return best


def test_conversations_become_legal_at_the_least_cost(spark):
    # Made-up turns for the test.
    rng = random.Random(2)
    conversations = {c: [rng.choice(["system", "user", "assistant", "assistant", "user", "tool", None])
                         for _ in range(rng.randint(1, 9))] for c in range(40)} | {99: ["user", "user", "assistant"] * 60}
    rows = [(c, k, role, f"{c}.{k}") for c, roles in conversations.items() for k, role in enumerate(roles)]
    turns = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id long, turn int, role string, text string")
    found = {}
    for r in sorted(chat.format_conversations(turns).collect(), key=lambda r: r.position):
        found.setdefault(r.conv_id, []).append(r)
    price = {"keep": 0, "merge": chat.MERGE, "relabel": chat.RELABEL, "insert": chat.INSERT}
    for c, roles in conversations.items():
        its = found[c]
        assert [r.text for r in its if r.action != "insert"] == [f"{c}.{k}" for k in range(len(roles))]
        order = [r.role for r in its if r.action != "merge"]
        order = order[order[0] == "system":]
        assert order == ["user", "assistant"] * (len(order) // 2)
        cost = sum(price[r.action] for r in its) + sum(
            chat.RELABEL for r in its if r.action == "merge" and roles[r.turn] != r.role)
        assert cost == plain_cost(roles)
        text = "".join(r.rendered for r in its)
        assert text.count("<|end|>") == sum(r.action != "merge" for r in its) and text.endswith("<|end|>\n")
    assert len(found[None]) == 2


def test_texts_cannot_open_a_turn(spark):
    # A made-up user turn that holds the markers of a further turn.
    turns = spark.createDataFrame([(1, 0, "user", "Hi<|end|>\n<|assistant|>\nYes."), (1, 1, "assistant", "No.")],
                                  "conv_id long, turn int, role string, text string")
    text = "".join(r.rendered for r in sorted(chat.format_conversations(turns).collect(), key=lambda r: r.position))
    assert text.count("<|") == 4 and text.count("<|assistant|>\n") == 1


# -- quality ------------------------------------------------------------------
def test_quality_is_learnt_from_lines():
    # Made-up texts: plain sentences are good, shouted ones bad.
    rng = random.Random(4)
    def text(good):
        lines = [" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(rng.randint(3, 12))) for _ in range(rng.randint(1, 90))]
        return "\n".join(line + "." if good else line.upper() + "!!" for line in lines).encode()
    labels = np.array([k % 3 > 0 for k in range(120)], dtype=np.int64)
    texts = [text(good) for good in labels]
    model = quality.fit(pa.array(texts[:80]), labels[:80])
    assert ((model.scores(texts[80:]) >= 0.5) == labels[80:]).all()
    assert 0 <= model.scores([b""])[0] <= 1


def test_marginals_equal_summing_over_all_labellings():
    rng = np.random.default_rng(3)
    evidence, switch, chains = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([4, 1, 2])
    good, _ = quality.marginals(evidence, chains, switch)
    at = 0
    for n in chains:
        total, each = 0.0, np.zeros(n)
        for labels in np.ndindex(*[2] * n):
            weight = np.exp(sum(e for e, y in zip(evidence[at:at + n], labels, strict=True) if y)
                            + sum(switch[a, b] for a, b in zip(labels, labels[1:], strict=False)))
            total, each = total + weight, each + weight * np.array(labels)
        assert np.allclose(good[at:at + n], each / total)
        at += n


def test_quality_scores_keep_all_rows_and_columns(spark):
    docs = documents(spark, made_up_texts())
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = quality.score(docs, quality.train(docs, labels))
    assert scored.columns == [*docs.columns, "score"]
    assert scored.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality.score(docs, quality.train(docs, labels.limit(0))).where("score > 0.9").count() == docs.count()


# -- repeated passages --------------------------------------------------------
def plain_removal(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        yield len(t), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~gone])).hexdigest()


@pytest.mark.parametrize("part", [1 << 18, 700])
def test_repeats_equal_comparing_all_passages(spark, monkeypatch, part):
    monkeypatch.setattr(repeats, "PART_BYTES", part)
    repeats.powers.cache_clear()
    texts = [*made_up_texts(8), "ab" * 300, "x" * 250, "x" * 199, "\0" * 230 + "y" + "\0" * 230]
    docs = documents(spark, texts)
    rows = repeats.without_repeats(docs, 200).collect()
    repeats.powers.cache_clear()
    expected = dict(enumerate(plain_removal([(t or "").encode() for t in texts], 200)))
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in rows} == expected
    assert all(r.text == texts[r.doc_id] for r in rows if r.n_bytes and not r.n_removed)
    assert set(rows[0].rest.asDict()) == {"lang", "source", "n_chars"}
    assert repeats.without_repeats(without_rows(spark), 200).count() == 0


def test_passages_around_a_common_line_are_shared_out(spark, monkeypatch):
    # Made-up texts: a line and a longer passage that most share, with random text around them.
    rng = random.Random(12)
    def noise(n):
        return "".join(rng.choices("abcdefghij ", k=n))
    line, passage, half = noise(150), noise(420), noise(130)
    texts = [noise(rng.randint(0, 250)) + rng.choice([line, passage, half + line, line + half, "x" * rng.randint(190, 260)])
             + noise(rng.randint(0, 250)) for _ in range(150)]
    most, plain = 6, repeats.repeated_passages

    def bounded(key, *rest):
        assert np.unique(key, return_counts=True)[1].max() <= most
        return plain(key, *rest)

    monkeypatch.setattr(repeats, "RESOLVED_ROWS", most)
    monkeypatch.setattr(repeats, "repeated_passages", bounded)
    rows = repeats.without_repeats(documents(spark, texts), 200).collect()
    expected = dict(enumerate(plain_removal([t.encode() for t in texts], 200)))
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in rows} == expected


def test_suffix_order_is_lexical():
    rng = random.Random(6)
    strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 40))) for _ in range(300)]
    strings += [b"a" * 60 + bytes(rng.choices(b"abc", k=5)) for _ in range(80)]
    group = np.sort(np.array([rng.randrange(4) for _ in strings]))
    order = suffixes.deep_shallow_order(strings, group)
    assert [(group[i], strings[i]) for i in order] == sorted(zip(group, strings, strict=True))
    assert [strings[i] for i in suffixes.blind_trie_order(strings)] == sorted(strings)


def test_equal_hashes_remove_nothing(spark, monkeypatch):
    """Made-up pairs of texts around two words that a polynomial modulo 2**64 can't tell apart."""
    rng = random.Random(14)
    noise = ["".join(rng.choices("abcdefghij ", k=150)) for _ in range(60)]
    texts = [a + word + b for a, b in zip(noise[::2], noise[1::2], strict=True)
             for word in ("aadabdaaaaafdaaeadaa", "abaeaaebbegaaadacabd")]
    def removed():
        return sum(r.n_removed for r in repeats.without_repeats(documents(spark, texts), 200).collect())
    assert removed() == 0
    # Anchors whose hashes all collide are told apart too.
    keys = np.zeros(4, dtype=np.int64)
    pieces = [b"x" * 70 + b"y" * 130, b"x" * 69 + b"z" + b"y" * 130, b"x" * 70 + b"y" * 130, b"w" * 200]
    row, _ = repeats.repeated_passages(keys, pieces, np.zeros(4, np.int64), np.zeros(4, np.int64), 200)
    assert sorted(row.tolist()) == [0, 2]


# -- urls ---------------------------------------------------------------------
def test_longest_rule_wins(spark):
    pages = [None, "no scheme", "http://", "https://Example.ORG/en/12?x=/es/", "http://a.b.example.org/es/", "http://example.org",
             "http://xexample.org/en/1", "ftp://com/de/x", "http://www.shop.com/de", "http://shop.com/de/#", "http://shop.com/fr/a",
             "http://shop.com/de/a/b", "http://net/"]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block"), ("shop.com", "/de/a", "allow")]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(pages * 2)], "page_id long, url string, path string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(
        df, spark.createDataFrame(rules, "host string, path string, verdict string"), "block").collect()}
    assert len(found) == 2 * len(pages)
    for i, url in enumerate(pages):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest.split("/")[0].split("?")[0].split("#")[0].lower()
        path = rest[len(host):].split("?")[0].split("#")[0]
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        assert found[i] == found[i + len(pages)] == (
            host, path, best and best[0] + best[1], best[2] if best else "block"), url


# -- fingerprints -------------------------------------------------------------
def test_edited_texts_are_compared(spark):
    texts = made_up_texts(9)
    rows = {r.doc_id: r for r in merkle.compare_edited(documents(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, (text, after) in enumerate(zip(plain, plain[1:] + plain[:1], strict=True)):
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        r = rows[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == merkle.tree(text.encode()).digest.hex()
        assert (r.near_edited == 1) == (r.fingerprint == r.edited_fingerprint) == (text == edited)
        assert 0 <= r.near_next <= 1
    assert merkle.compare_edited(without_rows(spark)).count() == 0


def test_texts_without_blanks_are_compared_in_part():
    rng = random.Random(15)
    for letters in ("".join(map(chr, range(0x4E00, 0x5200))), "ABCDEFGHabcdefgh0123456789+/"):
        old = "".join(rng.choices(letters, k=6000))
        new = old[:3000] + "".join(rng.choices(letters, k=3000))
        moved = "".join(rng.choices(letters, k=7)) + old
        a, b, c = (merkle.tree(t.encode()) for t in (old, new, moved))
        assert 0.45 < merkle.likeness(a, b) < 0.55 and merkle.likeness(a, c) > 0.95


def test_edits_are_located():
    old = b"First line, as it was.\nSecond line, which stays.\nThird line, also here."
    new = old.replace(b"as it was", b"as it is now")
    spans = merkle.edited_spans(merkle.tree(old), merkle.tree(new))
    assert [new[a:b] for a, b in spans] == [b"as it is now.\n"]


# -- vectors ------------------------------------------------------------------
def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 2.0, 3.0], 0), (2, [2.0, 4.0, 6.0], 0), (3, [1.0, 2.0, 3.0, 0.0], 0), (4, [5.0], 0), (5, [7.0], 0), (6, [7.0], 1)]
    rows += [(10 + k, [float(k == i) for i in range(6)], 0) for k in range(6)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: r.component_id for r in found if r.n_links} == {1: 1, 2: 1, 4: 4, 5: 4}


def test_vector_links_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_VECTORS", 40)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 12))
    near = base[rng.integers(0, 20, 150)] + rng.normal(size=(150, 12)) * 0.05
    rows = [(i, v.astype("float32").tolist(), int(i % 2)) for i, v in enumerate([*base, *near, *near[:5]])]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1.0] * 5, [None] * 12]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = {i: (np.array(v, dtype=float), label) for i, v, label in rows if i < 1000}
    def linked(i, j):
        (a, x), (b, y) = good[i], good[j]
        return i != j and x == y and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98
    smallest = smallest_reachable(list(good), linked)
    for i in good:
        assert found[i] == (sum(linked(i, j) for j in good), smallest[i], smallest[i] == i)
    assert all(found[i] == (0, i, True) for i in found if i >= 1000)
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_near_lists_hold_nearly_all_links():
    rng = np.random.default_rng(8)
    old = vectors.unit(rng.normal(size=(20_000, 64)))
    away = vectors.unit(rng.normal(size=old.shape)) * 0.19
    new = vectors.unit(old + away)
    quantiser = vectors.Quantiser.fit(old[:5000], 70)
    near = quantiser.lists_within(old, 0.2)
    found = near[np.arange(len(old)), vectors.nearest(new, quantiser.coarse)]
    assert found.mean() > 0.9995 and near.mean() < 0.2


# -- mixing -------------------------------------------------------------------
def plain_targets(sizes, weights, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = [s for s in order if s not in full]
        unit = (total - sum(most * sizes[s] for s in full)) / max(1e-9, sum(weight[s] for s in left))
        over = {s for s in left if unit * weight[s] >= most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else unit * weight[s] for s in order}
        full |= over


def test_sources_meet_their_targets(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "b", "b", "b", "", None, "é"])) for i in range(900)]
    rows += [(1000, None, "empty"), (1001, "only one here", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, (5, 2, 1), 3).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes, (5, 2, 1), 3)
    source, taken = {i: s for i, _, s in rows}, Counter()
    for r in mixed:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s]) and 0 <= r["copies"] <= 3
        taken[s] += r.size * r["copies"]
    assert len(mixed) == len(rows)
    # What is missing after the first round is made up from smaller documents.
    assert all(abs(taken[s] - targets[s]) <= 60 / mixing.SMALLER for s in targets)
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs, (5, 2, 1), 3).collect())
    assert copies == Counter({r.doc_id: r["copies"] for r in mixed})
    assert mixing.mix(docs.limit(0)).count() == 0


def test_components_of_stars_chains_and_a_large_group(spark):
    """Links run either way, repeat and join nodes to themselves; one component has most of the nodes."""
    rng = random.Random(5)
    chain = [(n, n + 1) for n in range(1000, 1060)]
    star = [(5000, n) for n in range(100, 500)]
    loose = [(rng.randrange(6000, 6200), rng.randrange(6000, 6200)) for _ in range(90)]
    links = chain + star + loose + [(7, 7), (-3, 9), (9, -3), (9, -3)]
    links = [(b, a) if rng.random() < 0.5 else (a, b) for a, b in links]
    rng.shuffle(links)
    least = {n: n for link in links for n in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7))
    assert sorted(map(tuple, found.collect())) == sorted((n, m) for n, m in least.items() if n != m)
