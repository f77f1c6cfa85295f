"""Corpus operators against brute force, on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillgate.llm import (
    idcoder,
    language,
    line_dedup,
    minhash,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    substrings,
    token_files,
)
from tillgate.llm.graph import connected_components
from tillgate.llm.tokens import encoder, tokenizer_file
from tillgate.sources.storage import new_workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls everywhere, empty, long, repeated and tied rows, and a column named like one of the operators' own."""
    texts = [None, "", " \n\t ", "one", words(1, 4000), "é ü　ß x" * 9, "<|endoftext|> a  b\n\n c"]
    texts += ["\n".join(words(10 * i + j, 12) for j in range(8)) for i in range(12)]
    texts += [texts[8], texts[8] + " end", texts[9] + "\n" + texts[10]]
    rows = [(i, t, None if i % 5 == 0 else "xx", None if i % 4 == 0 else f"s{i % 3}", None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, None, None, None, None, None)], SCHEMA).repartition(3)


def test_word_cache_gives_the_tokenizers_ids(docs):
    encode = encoder(tokenizer_file())
    for (text,) in docs.select("text").collect() * 2:
        want = encode.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == want


def test_texts_encoded_together_keep_their_own_ids():
    # Made-up texts that mix all kinds of white space, letters and an added token.
    parts = ["a", "b7", "é", "日本", "'s", "!", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u200b", "<|endoftext|>"]
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)), ""]
    words = encoder(tokenizer_file())
    got = words.encode_all(pa.array([" before", *texts], pa.string())[1:], b"\7\0\0\0")
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*words.tokenizer.encode(text or "", add_special_tokens=False).ids, 7]


def test_packing_fills_sequences_without_gaps(spark, docs):
    pieces = packing.token_pieces(docs, tokenizer_file(), capacity=256)
    rows = packing.pack_best_fit(pieces.withColumn("offset", F.lit("old")), 256).collect()
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 256
    rooms: list[int] = []  # First fit, longest first.
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= length), len(rooms))
        rooms[at:] = [(rooms[at] if at < len(rooms) else 256) - length, *rooms[at + 1 :]]
    assert len(by_sequence) <= len(rooms)
    assert len(rows) == pieces.count()
    assert packing.pack_best_fit(pieces.limit(0), 256).count() == 0


def test_fullest_combination_is_the_fullest():
    rng = random.Random(5)
    for _ in range(300):
        counts = Counter(rng.choices(range(1, 21), k=rng.randint(1, 8)))
        got = packing.fullest_combination(dict(counts), 20)
        first, sums = max(counts), {0}
        for length in (counts - Counter([first])).elements():
            sums |= {s + length for s in sums}
        assert all(counts[k] >= n for k, n in got.items())
        assert sum(k * n for k, n in got.items()) == first + max(s for s in sums if s <= 20 - first)


def test_mix_meets_targets_and_repeats(docs):
    first = sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    assert first == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    assert len(first) == docs.count()
    taken, targets, largest = Counter(), {}, Counter()
    for _, source, size, _, target, copies in first:
        assert 0 <= copies <= 3
        taken[source] += copies * size
        targets[source] = target
        largest[source] = max(largest[source], size)
    assert sum(targets.values()) == pytest.approx(sum(r[2] for r in first))
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1 for s in targets)
    assert mixing.apply_mix(docs).count() == sum(r[5] for r in first)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("weights", [(7, 3), (4, 1), (1, 3)])
def test_short_documents_make_up_for_a_very_long_one(spark, weights):
    rng = random.Random(12)
    rows = [(0, "a", 100_000)] + [(i, "a", rng.randint(10, 30)) for i in range(1, 5001)] + [(i, "b", 200) for i in range(6000, 6500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int").selectExpr("doc_id", "source", "repeat('w ', n) as text")
    sources = mixing.mix_sources(docs, weights).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")), F.first("target"), F.first("source_size"))
    assert all(abs(taken - target) <= size / 1000 for _, taken, target, size in sources.collect())


def test_rounding_follows_the_rates_however_rows_are_dealt(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([1, 1, 1, 2]), rng.choice([5, 5, 5, rng.randint(1, 90)]), int(rng.random() * 3 * 2**24)) for i in range(3000)]
    rated = spark.createDataFrame(rows, "doc_id long, source_no int, size long, rate long")
    got = [{r.doc_id: r.copies for r in mixing.round_in_order(rated.repartition(n)).collect()} for n in (1, 7)]
    assert got[0] == got[1] and len(got[0]) == 3000
    for source in (1, 2):
        mine = [(size, rate / 2**24, got[0][i]) for i, no, size, rate in rows if no == source]
        assert all(abs(copies - rate) < 1 for _, rate, copies in mine)
        assert abs(sum(size * (copies - rate) for size, rate, copies in mine)) <= 45


def test_targets_reshare_what_exceeds_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 1000)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    level = (3010 - 30) / (2 + 1 + 5)
    assert got == {"a": 30, "b": pytest.approx(2 * level), "c": pytest.approx(level), None: pytest.approx(5 * level)}


def test_repeated_runs_go_and_first_ones_stay(docs):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_runs(docs).collect() if r.doc_id is not None}
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    assert all(got[i].text == texts[i] and got[i].n_removed_lines == 0 for i in range(19))
    assert (got[19].text, got[19].n_removed_lines) == ("", 8) and (got[21].text, got[21].n_removed_lines) == ("", 16)
    assert got[20].text == texts[20].split("\n")[-1]
    assert line_dedup.drop_repeated_runs(docs.limit(0)).count() == 0


def test_every_repeated_pair_of_lines_goes(spark):
    rng = random.Random(11)
    texts = ["\n".join(rng.choices(["", " ", *"abcdefghijklmnopqrstuvwxyz"], k=rng.randint(1, 9))) for _ in range(150)]
    texts += ["q\nq\nq", "1\n2\n\n\n\n\n3\n4", "1\n2\n\n\n\n\n3\n4"]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    first: dict[tuple, tuple] = {}
    for doc, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            if "".join(pair).strip() and (at := first.setdefault(pair, (doc, i))) != (doc, i):
                gone |= {i + 1} if at == (doc, i - 1) else {i, i + 1}
        left = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        if gone and not left.strip():
            left, gone = "", lines
        assert (got[doc].text, got[doc].n_removed_lines, got[doc].n_lines) == (left, len(gone), len(lines))
    assert got[152].text == ""


def test_chunk_boundaries_survive_an_inserted_line(spark):
    lines = [words(i, 6) for i in range(60)]
    texts = ["\n".join(lines), "\n".join([*lines[:30], "new", *lines[30:]])]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    old, new = ({tuple(c["lines"]) for c in r[0]} for r in table.select(line_dedup.line_chunks(F.col("text"))).collect())
    assert len(old) > 8 and len(old - new) <= 2 and len(new - old) <= 3
    assert sum(len(c) - 1 for c in old) == 59


def test_copies_of_whole_texts_become_empty(spark):
    texts = ["\n".join(words(50 * i + j, 9) for j in range(2 + i % 11)) for i in range(60)]
    table = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(table).collect()}
    assert [got[i] for i in range(120)] == texts + [""] * 60


@pytest.mark.parametrize("text", ["½", "² ①", "12 _ !", "", None])
def test_numerals_have_no_language(text):
    model = language.fit({"xx": ["some words here", "more words"]})
    assert model.identify(text)[0] == "und" and model.identify("some wörds")[0] == "xx"


def test_simhash_groups_match_all_pairs(docs, spark):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    text = {r.doc_id: r.text for r in docs.collect()}
    parts = text[7].lower().encode().split()
    hashes = [xxh64_intdigest(b" ".join(parts[i : i + 3]), 42) for i in range(len(parts) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    assert prints[7] == want and prints[0] == prints[1] == 0
    group = {d: d for d in prints if d is not None}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert all(r.component_id == group[r.doc_id] for r in rows if r.doc_id is not None)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_per_group_stays_without_or_with_repeated_ids(spark):
    a, b, c = (words(i, 60) for i in (901, 902, 903))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (4, c), (4, c), (None, c)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (4, c)], key=str)


def test_splitting_fingerprints_loses_no_close_pair():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    near = prints[:500] ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64))
    every = np.unique(np.concatenate([prints, near, near[:200] ^ np.uint64(4)]))
    tree = simhash.plan_shards(every, 30, 2)
    met = set()
    for _, part in simhash.deal(every, tree, 2):
        for p in part:
            met |= {(int(p), int(q)) for q in part[np.bitwise_count(part ^ p) <= 2]}
    assert tree and met == {(int(p), int(q)) for p in every for q in every[np.bitwise_count(every ^ p) <= 2]}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (130, 129)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 131)}}


def test_quality_keeps_good_and_rejects_junk(spark):
    good = [(i, words(i, 300 + i % 50)) for i in range(200)]
    junk = [(1000 + i, words(i, 300).replace(" ", "%%% ")) for i in range(40)]
    table = spark.createDataFrame([*good, *junk, (5000, None), good[3]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200, 2)] + [(1000 + i, 0) for i in range(20)] + [(7, None)], "doc_id long, quality int")
    got = {r.doc_id for r in quality.resample_quality(table, labels).collect()}
    assert got >= {i for i, _ in good} and not got & {i for i, _ in junk}
    assert quality.resample_quality(table, labels.limit(0)).count() == table.count()
    assert quality.resample_quality(table, labels, keep=50).count() in (50, 51)
    assert quality.resample_quality(table.limit(0), labels).count() == 0


def test_kth_largest_is_exact(spark):
    values = [random.Random(4).gauss(0, 1) ** 7 for _ in range(9000)] + [2.0] * 50
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert all(quality.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1] for k in (1, 1500, 9050))


def test_language_models_sum_to_one_and_tell_languages_apart(spark, docs):
    texts = {"p": [words(i, 80) for i in range(20)], "q": [words(i, 80).translate(str.maketrans("abcdefgh", "hgxyzuvw")) for i in range(20)]}
    model = language.fit(texts)
    letters = np.arange(97, 123, dtype=np.uint64)
    codes = np.concatenate([[32, 97, 98, c] for c in [*letters, 32]]).astype(np.uint64)
    assert np.all(model.chance(codes, np.arange(3, len(codes), 4), 4).sum(axis=0) <= 1 + 1e-9)
    assert model.chance(codes, np.arange(3, len(codes), 4), 4).sum(axis=0)[0] > 0.99
    assert all(model.identify(words(i, 30))[0] == "p" for i in range(100, 150))
    rows = language.identify_languages(docs, model).collect()
    assert len(rows) == docs.count()
    assert {r.lang_pred for r in rows if r.doc_id in (0, 1, 2)} == {"und"} and all(0 <= r.score <= 1 for r in rows)


def test_language_accuracy_on_held_out_documents(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    model = language.learn_languages(table.where("doc_id % 2 = 0"))
    found = language.identify_languages(table.where("doc_id % 2 = 1"), model).join(table, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_are_learned_from_every_text(spark):
    # Words made up for the test; each of the last 20 texts has letters of its own.
    rows = [(i, "p", words(i, 12)) for i in range(1500)] + [(i, "q", words(i, 12).upper()) for i in range(1500, 1510)]
    rare = [(2000 + i, "p", f"{chr(0x3B1 + i)}{chr(0x3B2 + i)} " * 3) for i in range(20)]
    table = spark.createDataFrame([*rows, *rare], "doc_id long, lang string, text string")
    model = language.learn_languages(table)
    texts = {k: [t for _, lang, t in [*rows, *rare] if lang == k] for k in "pq"}
    want = language.fit(texts)
    assert model.languages == want.languages and np.isfinite(model.limits).all()
    assert all(np.array_equal(a, b) for a, b in zip(model.grams, want.grams))
    assert all(np.allclose(a, b) for a, b in zip(model.chances + model.backoffs, want.chances + want.backoffs))
    assert all(model.identify(t)[0] == "p" for _, _, t in rare)
    codes = np.concatenate([[32, 97, 98, c] for c in [*range(97, 123), 32]]).astype(np.uint64)
    short = language.learn_languages(table, most=300)
    assert max(map(len, short.grams)) <= 601 < len(model.grams[-1])
    assert np.all(short.chance(codes, np.arange(3, len(codes), 4), 4).sum(axis=0) <= 1 + 1e-9)


def test_likeness_follows_the_shared_shingles(docs):
    a = words(1, 600)
    b = " ".join(a.split()[:450] + words(2, 150).split())
    assert minhash.likeness(minhash.fingerprint(a), minhash.fingerprint(b)) == pytest.approx(446 / 746, abs=0.1)
    assert minhash.likeness(minhash.fingerprint("a b"), minhash.fingerprint("c d")) < 0.2
    rows = minhash.compare_with_edits(docs).collect()
    assert len(rows) == docs.count()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(r.n_chars == len(text[r.doc_id]) and 0 <= r.near_next <= 1 for r in rows)
    assert minhash.compare_with_edits(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, docs):
    path = new_workspace(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file())
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    encode = encoder(tokenizer_file()).encode
    text = {r.doc_id: r.text for r in docs.collect()}
    at = 0
    for r in rows:
        assert r.start == at and bytes(r.ids) == encode(text[r.doc_id]) + (2).to_bytes(4, "little")
        at += r.n_tokens
    assert [r.doc_id for r in rows] == [None, *sorted([*range(22), 9])]


def test_range_coder_keeps_ids_beyond_any_total(monkeypatch):
    ids = np.random.default_rng(3).integers(0, 3000, 60_000).astype(np.uint32)
    plain = idcoder._Model.__init__

    def crowded(model, lanes, symbols):
        plain(model, lanes, symbols)
        model.counts = model.counts + (1 << 21)
        model._total()

    monkeypatch.setattr(idcoder._Model, "__init__", crowded)
    assert (idcoder.decode_ids(idcoder.encode_ids(ids)) == ids).all()


def test_range_coder_blends_contexts_over_a_whole_block():
    rng = np.random.default_rng(4)
    following = rng.integers(0, 20_000, (20_000, 2))
    ids = [0]
    for choice in rng.integers(0, 3, (1 << 20) - 1).tolist():
        ids.append(int(following[ids[-1], choice]) if choice < 2 else len(ids) * 7919 % 20_000)
    ids = np.array(ids, np.uint32)
    data = idcoder.encode_ids(ids)
    assert (idcoder.decode_ids(data) == ids).all()
    shares = np.bincount(ids)[np.unique(ids)] / len(ids)
    assert 8 * len(data) / len(ids) < 0.8 * -(shares * np.log2(shares)).sum()


def test_blend_gives_each_id_an_interval_of_its_own():
    rng = np.random.default_rng(5)
    model = idcoder._Model(50, 30)
    for _ in range(40):
        total = model.predict()
        intervals = [model.interval(np.full(50, i)) for i in range(30)]
        at = np.zeros(50, np.int64)
        for i, (start, size) in enumerate(intervals):
            assert (start == at).all() and (size > 0).all()
            at = start + size
            assert (model.find(start) == i).all() and (model.find(at - 1) == i).all()
        assert (at == total).all()
        symbols = rng.integers(0, 30, 50) % rng.integers(1, 31, 50)
        model.interval(symbols)
        model.learn(symbols)


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 127, 129, 4000):
        for high in (1, 2, 50_000):
            ids = rng.integers(0, high, n).astype(np.uint32)
            assert (idcoder.decode_ids(idcoder.encode_ids(ids)) == ids).all()
    block = bytearray(idcoder.pack_block([1, None], [3, 1], np.array([5, 6, 2, 2], np.uint32)))
    assert idcoder.unpack_block(bytes(block))[0] == [1, None]
    block[-1] ^= 1
    with pytest.raises(ValueError):
        idcoder.unpack_block(bytes(block))


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(8)
    base = ["".join(rng.choices("abé \n", k=rng.randint(0, 160))) for _ in range(20)]
    texts = base + [rng.choice(base)[rng.randint(0, 60) :] + "x" + rng.choice(base) for _ in range(30)]
    texts += ["ab" * 60, "a" * 43, "a" * 40, None, "", base[0]]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 40] for t in raw for i in range(len(t) - 39))
    got = substrings.remove_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 40)
    rows = {r.doc_id: r for r in got.collect()}
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for at in range(len(text) - 39):
            if seen[text[at : at + 40]] > 1:
                gone[at : at + 40] = b"\1" * 40
        assert bytes(rows[i].kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert (rows[i].n_removed, rows[i].n_spans) == (sum(gone), sum(map(bool, bytes(gone).split(b"\0"))))


def test_rows_without_an_id_of_their_own_keep_their_text(spark):
    shared, own = words(1, 60), [words(i, 90) for i in range(2, 7)]
    rows = [(None, own[0]), (None, own[1] + shared), (5, own[2]), (5, shared + own[3]), (5, own[4]), (5, own[4])]
    got = substrings.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()
    kept = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got)
    want = [(d or 0, len(t), len(t) if t == own[4] else len(shared) if shared in t else 0) for d, t in rows]
    assert [k[:2] for k in kept] == sorted(w[:2] for w in want)
    # Where the texts around the shared string happen to agree, a few more bytes go.
    assert all(w <= k <= w + 2 for (*_, k), (*_, w) in zip(kept, sorted(want)))


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 8)).round(1)
    vectors[50:90] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, [1.0]), (305, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    got = neighbours.nearest(table.where("vec_id % 10 = 0"), table, 5).collect()
    norms = np.linalg.norm(vectors, axis=1)
    for q in range(0, 300, 10):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        scores = vectors @ vectors[q] / norms / norms[q]
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-round(scores[i], 12), i))[:5]
        assert [v for _, v, _ in mine] == want and np.allclose([s for *_, s in mine], scores[want])
    assert {r.query_id for r in got} == set(range(0, 300, 10))
