"""Each operator against a brute-force version or a round trip, on small made-up rows that include odd ones."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from salesboard.llm import archives, bpe, decontaminate, embeddings, line_runs, minhash, passages, sharding, suffix_runs, toxicity, wordpiece

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(n))


def odd_texts():
    base = prose(1, 300)
    edited = base.split()
    edited[10], edited[200] = "changed", "Too"
    return [(1, base), (2, " ".join(edited)), (3, base), (4, None), (5, ""), (6, " \n\t "), (7, "Two words"), (8, "two  WORDS"), (None, base),
            (9, prose(2, 20_000)), (10, base[:400] + prose(3, 50)), (10, prose(4, 30)), (11, "é—\n" * 40), (12, "a" * 300), (13, "a" * 80)]


def test_near_duplicates_match_all_pairs(spark, documents):
    rows = odd_texts()[:11] + [(20 + i, " ".join(w if j % 41 != i else f"x{i}" for j, w in enumerate(prose(5, 200).split()))) for i in range(12)]
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    ids = [i for i in sets if i is not None]
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = minhash.near_duplicate_groups(spark, documents(rows), 85).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id} == {i: (len(sets[i]), group[i], i == group[i]) for i in ids}
    assert minhash.near_duplicate_groups(spark, documents([]), 85).count() == 0


def test_short_texts_meet_their_longer_versions(spark, documents):
    texts = [prose(100 + i, 8) for i in range(30)]
    rows = [(3 * i + k, t) for i, text in enumerate(texts) for k, t in enumerate((text, f"first {text}", f"{text} last"))]
    found = minhash.near_duplicate_groups(spark, documents(rows), 80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 3 for i, _ in rows}


@pytest.mark.parametrize("range_bytes,fan", [(passages.RANGE_BYTES, passages.FAN), (1000, 3)], ids=["one_level", "three_levels"])
def test_passages_match_every_window(spark, documents, monkeypatch, range_bytes, fan):
    monkeypatch.setattr(passages, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(passages, "FAN", fan)
    rows = [r for r in odd_texts() if r[0] not in (None, 9, 10)]
    first, expected = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 49):
            if first.setdefault(data[s : s + 50], i) < i:
                gone[s : s + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        expected[i] = (len(data), int(gone.sum()), int(np.diff(np.append(0, gone)).clip(0).sum() if gone.any() else 0), hashlib.sha256(kept).hexdigest())
    found = passages.cut_passages(spark, documents(rows)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found}
    assert got == expected
    twice = passages.cut_passages(spark, documents([*rows, (20, rows[0][1]), (20, "new " + rows[0][1][:100])])).where("doc_id = 20")
    assert sorted((r.n_bytes, r.n_removed) for r in twice.collect()) == [(104, 100), (expected[1][0], expected[1][0])]
    assert passages.cut_passages(spark, documents([])).count() == 0


def test_exchange_levels_grow_with_the_logarithm():
    for ranges in (1, 2, 255, 256, 257, 2_500, 83_000, 8_000_000):
        levels = passages.widths(ranges)
        fans = [-(-above // width) for above, width in zip([ranges, *levels], levels)]
        assert levels[-1] == 1 and max(fans) <= passages.FAN
        assert len(levels) == 1 or passages.FAN ** (len(levels) - 1) < ranges


def test_one_holder():
    arrays = lambda *rows: (np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], bool))
    (grams, docs, several), more = passages.one_holder(*arrays((5, 2, False), (5, 1, False), (5, 2, False), (6, 2, False), (7, 3, True), (6, 2, False)))
    assert list(zip(grams, docs, several)) == [(5, 1, True), (6, 2, False), (7, 3, True)]
    assert list(zip(*more)) == [(5, 2)]
    assert not len(passages.one_holder(*arrays())[0][0])


def test_merged_runs_are_sorted():
    pick = random.Random(0)
    runs = [sorted(bytes(pick.choices(b"ab", k=12)) for _ in range(n)) for n in (0, 1, 50, 7, 200)]
    merged = list(suffix_runs.merge_runs([tuple(x.tobytes() for x in suffix_runs.front_code(np.frombuffer(b"".join(r), np.uint8).reshape(-1, 12))) for r in runs], 12))
    assert [key for key, _, _ in merged] == sorted(sum(runs, []))
    for (a, _, _), (b, _, n) in zip(merged, merged[1:]):
        assert a[:n] == b[:n] and (a == b or a[n] != b[n])


def test_lines_match_a_plain_count(spark, documents):
    shared = ["A line that many documents share", "  a LINE that many documents SHARE\t", "ÉÀ long line with accents ÉÀ", "éà long line with accents éà", "short"]
    rows = [(i, "\n".join([shared[i % 2], f"own line of document {i} here", shared[2 + (i == 3)], "short", ""])) for i in range(1, 6)] + [(8, None), (9, ""), (10, "\n\n")]
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    drop = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i < max(holders[key(line)])
    found = {r.doc_id: r for r in line_runs.drop_repeated_lines(spark, documents(rows), n_batches=3).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not drop(i, line)]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept)), i
    assert found[1].key == "k" and line_runs.drop_repeated_lines(spark, documents([])).count() == 0


def test_tokens_match_the_library_and_round_trip(spark, documents):
    rows = odd_texts() + [(30, "x" + " " * 5000 + "y's"), (31, "\n" * 3000), (32, "don't <|endoftext|> 12ab")]
    with open(RANKS, "rb") as f:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    found = bpe.tokenize(documents(rows), bpe.Tokenizer(spark, RANKS)).collect()
    assert sorted((r.token_ids, bytes(r.decoded)) for r in found) == sorted((plain.encode_ordinary(t or ""), (t or "").encode()) for _, t in rows)
    assert all(list(bpe.parts(text, 7)) == [text] or plain.encode_ordinary(text) == [i for p in bpe.parts(text, 7) for i in plain.encode_ordinary(p)] for _, text in rows if text)


def test_piece_counts_match_greedy_cutting():
    pieces = {b"a", b"b", b"ab", b"abab", b"abc", b"ba", b"bcab"}
    count = wordpiece.PieceCounter(pieces)
    for seed in range(300):
        word = bytes(random.Random(seed).choices(b"aabbc", k=9))
        at, n = 0, 0
        while at < len(word) and n is not None:
            size = next((k for k in range(9, 0, -1) if word[at : at + k] in pieces and at + k <= len(word)), None)
            at, n = (at + size, n + 1) if size else (len(word), None)
        assert count[word] == (n if n is not None else 1), word


def test_toxicity_on_held_out_texts(spark, documents):
    insult = lambda i: (" clodpole", " numpty")[i % 2]  # invented insults for this test
    rows = [(i, prose(i, 60) + (insult(i) if i % 4 == 0 else "")) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (900, None)], "doc_id bigint, toxic int")
    docs = documents(rows)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.fit(docs, labels).score(docs.text).alias("s")).collect()}
    held_out = range(300, 400)
    assert min(scores[i] for i in held_out if i % 4 == 0) > max(scores[i] for i in held_out if i % 4)
    assert scores[900] < 0.7 and scores[901] < 0.7


def test_leaks_tolerate_replaced_words(spark, documents):
    item = prose(7, 30).split()
    changed = [w if k not in (5, 17) else "other" for k, w in enumerate(item)]
    rows = [(1, prose(8, 50) + " " + " ".join(item) + " " + prose(9, 50)), (2, " ".join(changed).upper()), (3, prose(10, 200)), (4, None), (5, ""), (6, " ".join(item[:6]))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short one"), (None, "")], "item_id bigint, text string")
    found = decontaminate.find_leaks(spark, documents(rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1)}


def test_leaks_are_found_wherever_words_are_replaced(spark, documents):
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in (8, 9, 12, 13, 40)}
    gone = [(n, {k}) for n in (8, 9, 12) for k in range(n)] + [(13, {a, b}) for a in range(13) for b in range(a)] + [(40, set(range(k, 40, 5))) for k in range(5)]
    rows = [(i, " ".join(["before", *("other" if k in out else w for k, w in enumerate(items[n])), "after"])) for i, (n, out) in enumerate(gone)]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id bigint, text string")
    too_many = [(1000, " ".join("other" if k in (2, 6, 10) else w for k, w in enumerate(items[13]))), (1001, " ".join("other" if k in (3, 6) else w for k, w in enumerate(items[9])))]
    found = decontaminate.find_leaks(spark, documents(rows + too_many), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.n_equal) for r in found) == [(i, n, min(n, 13) - min(len(out), 2)) for i, (n, out) in enumerate(gone)]


def test_shards_keep_their_limit(spark, documents):
    rows = [(i, "x" * (i % 50)) for i in range(2000)] + [(None, "same" * 10)] * 500 + [(5000, "y" * 9000), (5001, None)]
    found = sharding.assign_shards(spark, documents(rows), 4000).collect()
    assert len(found) == len(rows)
    shards = {}
    for r in found:
        shards.setdefault((r.shard_depth, r.shard_prefix), []).append(r.n_bytes)
    assert all(sum(s) <= 4000 or sum(map(bool, s)) == 1 for s in shards.values())
    assert sharding.assign_shards(spark, documents([]), 4000).count() == 0


def test_embeddings_match_all_pairs(spark):
    random_ = np.random.default_rng(0)
    base = random_.normal(size=(20, 24))
    vectors = np.concatenate([base, base[:10] + 0.2 * random_.normal(size=(10, 24)), base[:3], 2 * base[:2]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 24, 1), (102, [float("nan")] * 24, 1), (103, [None] * 24, 1), (104, vectors[0].tolist(), None), (105, [], 1)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in group:
        group = np.array([min(group[i], *group[links[i]], group[i]) for i in range(len(group))])
    found = {r.vec_id: r for r in embeddings.link_embeddings(spark, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int"), 0.93).collect()}
    assert all((found[i].n_links, found[i].component_id) == (links[i].sum(), group[i]) for i in range(len(rows)))
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in odd)


def test_archive_shards_keep_their_size_with_uneven_ids(spark, tmp_path):
    rows = [(i, "u", f"{i} " * 100) for i in [*range(200), 10**15]] + [(None, "u", f"none {i} " * 50) for i in range(200)]
    archives.write_archives(spark, spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "pages"), shard_bytes=20_000)
    shards = spark.read.parquet(str(tmp_path / "pages" / "manifest")).groupBy("shard").sum("records").collect()
    assert sum(n for _, n in shards) == len(rows) and max(n for _, n in shards) < 60
    assert archives.read_archives(spark, str(tmp_path / "pages")).count() == len(rows)


def test_archives_round_trip(spark, tmp_path):
    long = "é<p>" * 400
    rows = [(1, "http://a/1", long), (2, "http://a/2", "short"), (3, None, long), (4, "http://a/4", None), (5, "http://a/5", "short"), (None, "u", "no id"), (9, "http://a/9", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for name in ("one", "two"):
        archives.write_archives(spark, pages, str(tmp_path / name), file_bytes=500, shard_bytes=3000)
    found = {r.page_id: r for r in archives.read_archives(spark, str(tmp_path / "one")).collect()}
    for i, url, html in rows:
        data = (html or "").encode()
        assert (found[i].url, found[i].payload_bytes, found[i].payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 9) if i in (1, 3) else ("response", None))
        assert found[i].payload is None if i in (1, 3) else bytes(found[i].payload) == data
    files = [{p.name: p.read_bytes() for p in (tmp_path / name).glob("*.gz")} for name in ("one", "two")]
    assert files[0] == files[1] and len(files[0]) > 2
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in files[0].values())
