"""Tokens, shards, source mix, quality and embedding links. All rows are made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import sys
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import byte_pairs, embedding_links, quality_model, shards, source_mix, token_files, word_codes

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "  two  spaces ", "\n\n a\n b", "don't  stop now x", "a" * 3000, "ab" * 700 + "!?" * 300, "你好 мир 🙂🙂 é", "<|endoftext|> x",
       "\x1cfile sep \x1c x", "word " * 2000, "tab\tin \tline", " lead", "trail ", "x \n y"]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, ids string, size int")


def test_byte_pairs_match_tiktoken(spark):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("same", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in byte_pairs.encode_documents(docs(spark, ODD), RANKS).collect()}
    digests = {r.doc_id: r for r in byte_pairs.token_digests(docs(spark, ODD), RANKS).collect()}
    for i, text in enumerate(ODD):
        want = library.encode_ordinary(text or "")
        assert rows[i].ids == want, text
        assert bytes(rows[i].data) == (text or "").encode()
        assert tuple(digests[i]) == (i, len(want), hashlib.sha256(np.array(want, dtype="<u4").tobytes()).hexdigest(),
                                     hashlib.sha256((text or "").encode()).hexdigest())


def test_long_words_merge_like_short_ones():
    pairs = byte_pairs.BytePairs(RANKS)
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 200))).encode() for _ in range(200)]
    assert [x.tolist() for x in pairs.merge(words)] == [byte_pairs.merge_long_word(w, pairs.ranks) for w in words]


def test_workers_keep_words_but_no_database_between_tasks():
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["unwonted gallimaufry", "a gallimaufry"]})
    first, again = ([(ids.tolist(), data) for _, ids, _, data in byte_pairs._coded(iter([texts]), RANKS)] for _ in range(2))
    assert first == again and first[0][1] == [b"unwonted gallimaufry", b"a gallimaufry"]
    pairs = byte_pairs.byte_pairs(RANKS)
    assert "gallimaufry" in pairs.words.codes and "db" not in vars(pairs)


def test_full_word_cache_stops_growing():
    words = word_codes.WordCodes(lambda texts: (np.array([len(t) for t in texts], dtype=np.uint32), np.ones(len(texts), dtype=np.int64)), most=1000)
    words.ids([" ".join(f"known{i}" for i in range(990))])
    size = sys.getsizeof(words.codes)
    for n in range(20):
        ids, counts = words.ids([" ".join(f"new{n}-{i}" for i in range(500)) + " known1 new"])
        assert counts.tolist() == [502] and ids[-2:].tolist() == [len(" known1"), len(" new")]
    assert len(words.codes) == 990 and sys.getsizeof(words.codes) == size


@pytest.mark.parametrize("plain", [False, True])
def test_token_files_round_trip(spark, tmp_path, plain):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    texts = ODD + ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>\n y"]
    token_files.write_token_files(docs(spark, texts), str(tmp_path / "tokens"), path, plain_specials=plain)
    start = 0
    rows = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(rows[i]) == (i, start, len(want), zlib.crc32(np.array(want, dtype="<u4").tobytes())), text
        start += len(want)


def test_packed_blocks_read_any_range():
    rng = np.random.default_rng(6)
    for ids in (np.zeros(0), np.array([5]), rng.integers(0, 50_000, 5000), rng.geometric(0.01, 4096),
                np.where(rng.random(3000) < 0.02, 4_294_967_295, 3), np.full(2048, 9)):
        ids = ids.astype(np.uint32)
        packed = token_files.pack_ids(ids)
        assert np.array_equal(token_files.read_ids(packed), ids)
        for a, b in ((0, 1), (1000, 1100), (1024, 2048), (2047, 99_999)):
            assert np.array_equal(token_files.read_ids(packed, a, b), ids[a:b])


def test_packing_is_smaller_than_plain_ids():
    ids = np.random.default_rng(1).geometric(0.01, 100_000).astype(np.uint32)
    assert len(token_files.pack_ids(ids)) < 0.4 * ids.nbytes


def test_shards_move_only_into_a_new_shard(spark):
    table = docs(spark, ["é" * (i % 5) for i in range(3000)]).unionByName(docs(spark, [None]))
    rows = shards.assign_shards(table, 24, rows_per_bucket=500).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24) and r.law == "key"
    assert len(rows) == 3001 and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 60 < sum(r.grown_shard == 24 for r in rows) < 190
    assert {(r.size, r.text_crc32) for r in rows} == {(8 + 2 * n, zlib.crc32(("é" * n).encode())) for n in range(5)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 300), rng.choice(["a"] * 20 + ["b", "b", "é", None, "Z"]), "clash") for i in range(4000)]
    rows += [(5000, None, "empty", ""), (5001, "x " * 90_000, "a", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, item string")
    mix = source_mix.mix_sources(table).collect()
    assert sorted(map(str, mix)) == sorted(map(str, source_mix.mix_sources(table.repartition(7)).collect()))
    size = defaultdict(int)
    for _, text, source, _ in rows:
        size[source] += len((text or "").split())
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, capped = {}, set()
    while True:
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        target = {s: 2 * size[s] if s in capped else left * weight[s] / free for s in order}
        over = {s for s in order if target[s] > 2 * size[s]}
        if not over:
            break
        capped |= over
    source = {i: s for i, _, s, _ in rows}
    taken = defaultdict(int)
    for r in mix:
        assert r.target == pytest.approx(target[source[r.doc_id]]) and r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
    assert len(mix) == len(rows)
    assert all(abs(taken[s] - target[s]) <= max(300, 0.01 * target[s]) for s in order if s != "a")
    copies = source_mix.take_copies(table, source_mix.mix_sources(table))
    assert copies.columns == table.columns and copies.count() == sum(r.copies for r in mix)


def test_expected_copies_are_kept(spark):
    rows = [(5 * s + i, "w " * n, f"s{s}") for s in range(200) for i, n in enumerate([50, 40, 30, 20, 10])]
    mix = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,), share=0.5)
    taken = np.zeros(5)
    for r in mix.collect():
        taken[r.doc_id % 5] += r.copies
    assert np.abs(taken / 200 - 0.5).max() < 0.12


def test_quality_model_on_held_out_documents(spark):
    rng = random.Random(9)
    def text(good):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
        return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
    labels = [(i, int(i % 4 != 0)) for i in range(900)]
    rows = [(i, text(q), None, q) for i, q in labels] + [(9000, None, "x", 0), (9001, "", "x", 0), (None, "abc def", "x", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = quality_model.fit_quality(table, spark.createDataFrame(labels + [(5, None), (None, 1)], "doc_id long, quality int"), max_training_docs=400)
    scored = quality_model.score_quality(table, model).collect()
    truth = dict(labels)
    held = [r for r in scored if r.held_out and r.doc_id in truth]
    assert len(scored) == len(rows) and len(held) > 200
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 3 == 1}
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.98
    kept = quality_model.keep_good(table, model)
    assert kept.columns == table.columns and kept.count() == sum(r.predicted for r in scored)


def test_features_of_a_long_text_in_parts():
    data = np.frombuffer(("ab c\nlonger words é " * 90 + "x" * 300).encode(), dtype=np.uint8)
    def counted(most):
        found = np.concatenate([buckets for buckets, _ in quality_model.features(data, np.array([0, len(data)]), most)])
        return np.bincount(found, minlength=quality_model.BUCKETS)
    assert np.array_equal(counted(50), counted(1 << 20)) and np.array_equal(counted(7), counted(1 << 20))


def test_quality_without_labels_or_rows(spark):
    table = docs(spark, ["a b", None])
    model = quality_model.fit_quality(table, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality_model.score_quality(table, model).collect()} == {0.5}


def test_unit_vectors_of_odd_embeddings(spark):
    inf = math.inf
    odd = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-inf, 1.0], [1e-300, 0.0], [3e300, -4e300], [5e-324], [-0.0, -2.0], [3.0, 4.0], [3.0, 4.0]]
    rows = spark.createDataFrame([(None if n == 10 else n, v) for n, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found = embedding_links.unit_vectors(rows)
    assert [r.vector for r in found.coalesce(1).collect()] == [None] * 6 + [[1.0, 0.0], pytest.approx([0.6, -0.8]), [1.0], [-0.0, -1.0]] + [pytest.approx([0.6, 0.8])] * 2
    # No component is divided by a total that is worked out for it alone.
    assert not re.search(r"/ (SQRT\()?(aggregate|array_max)\(", found._jdf.queryExecution().optimizedPlan().toString())


@pytest.mark.parametrize("pivots,cell", [(1, 10_000), (40, 30)])
def test_embedding_links_match_all_pairs(spark, pivots, cell):
    rng = np.random.default_rng(10)
    centers = rng.normal(size=(12, 8))
    vectors = [*(centers[rng.integers(12, size=300)] + rng.normal(scale=0.15, size=(300, 8))), *np.repeat(centers[:1], 40, axis=0), *rng.normal(size=(60, 8))]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [0.0] * 8, 1), (1002, [float("nan")] * 8, 1), (1003, [1.0, None] * 4, 1), (1004, [1.0], 1), (1005, [], 1),
             (1006, [x * 1e-200 for x in rows[0][1]], 1), (None, rows[0][1], 1)]
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, row int"), 0.95, pivots, cell).collect()
    good = [i for i, (_, v, _) in enumerate(rows) if v and len(v) == 8 and None not in v and any(v) and not np.isnan(v[0])]
    unit = np.array([np.array(rows[i][1]) / np.abs(rows[i][1]).max() for i in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    names = [rows[i][0] for i in good]
    label = {n: n for n in names}
    for _ in range(20):
        for a, b in np.argwhere(linked).tolist():
            if names[a] is not None and names[b] is not None:
                label[names[a]] = label[names[b]] = min(label[names[a]], label[names[b]])
    want = {r[0]: (0, r[0], True) for r in rows} | {n: (int(linked[i].sum()) - 1, label[n], label[n] == n) for i, n in enumerate(names)}
    assert len(got) == len(rows) and {r.vec_id: tuple(r)[1:] for r in got} == want


def test_a_vector_without_an_id_between_two_linked_ones(spark):
    """Angles of 0, 9 and 18 degrees: each links with the others, and the one without an id comes first."""
    rows = [(None, [math.cos(0.157), math.sin(0.157)]), (1, [1.0, 0.0]), (2, [math.cos(0.314), math.sin(0.314)])]
    rows += [(10 + i, [math.cos(x), math.sin(x)]) for i, x in enumerate((2.0, 4.0))]
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1), 0.95, pivots=1)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {None: (2, None), 1: (2, 1), 2: (2, 1), 10: (0, 10), 11: (0, 11)}


def test_vectors_of_each_length_are_linked(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(3)] + [(i, [1.0, 2.0]) for i in (5, 6)] + [(7, [2.0])]
    got = embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 5: (1, 5), 6: (1, 5), 7: (0, 7)}


@pytest.mark.parametrize("operator", [
    lambda d: shards.assign_shards(d, 24), lambda d: source_mix.mix_sources(d.withColumn("source", F.lit("s"))),
    lambda d: byte_pairs.token_digests(d, RANKS), lambda d: token_files.store_tokens(d, RANKS.replace(".tiktoken", ".json")),
    lambda d: embedding_links.link_embeddings(d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")))])
def test_empty_tables(spark, operator):
    assert operator(docs(spark, ["x"]).filter(F.lit(False))).count() == 0
