"""Exact copies, near copies, shared lines and repeated passages against brute force. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.functions.components import connected_components
from meterflow.llm import exact_copies, near_copies, repeated_lines, repeated_passages

SCHEMA = "doc_id long, text string, recipe string, text_key string, __row int"


def corpus(spark, texts, schema=SCHEMA):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "k", 1) for i, t in texts], schema)


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words))


def test_exact_copies(spark):
    rng = random.Random(1)
    long = prose(rng, 30_000)
    texts = [(3, "a  b"), (1, "a\tb"), (2, "a b "), (4, None), (5, ""), (6, " "), (7, long), (8, long.replace(" ", "\n", 9)),
             (9, long + "x"), (10, "é b"), (10, "é b"), (None, "a b")]
    got = sorted(map(tuple, exact_copies.find_exact_copies(corpus(spark, texts)).collect()), key=str)
    norm = lambda t: re.sub(r"[ \t-\r]+", " ", t or "")
    groups = defaultdict(list)
    for i, t in texts:
        groups[norm(t)].append(i)
    want = []
    for i, t in texts:
        ids = groups[norm(t)]
        keep = min(x for x in ids if x is not None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(norm(t).encode()).hexdigest()))
    assert got == sorted(want, key=str)


def test_chunks_that_share_an_identifier_are_told_apart(spark):
    weak = lambda chunk, seed: chunk[:1] * 16 if seed == 0 else exact_copies.chunk_digest(chunk, seed)
    got = exact_copies.find_exact_copies(corpus(spark, [(1, "ab"), (2, "ac"), (3, "ab")]), weak)
    assert {r.doc_id: r.keep_id for r in got.collect()} == {1: 1, 2: 2, 3: 1}


def jaccard(a, b):
    """Probability Jaccard of two Counters by its definition."""
    return sum(1 / sum(max(a[e] / a[d], b[e] / b[d]) for e in a.keys() | b.keys()) for d in a.keys() & b.keys())


def bag(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for family in range(8):
        base = prose(rng, 120).split()
        for edits in (0, 0, 1, 1, 2, 2, 3, 8):
            words = base[:]
            for _ in range(edits):
                words[rng.randrange(len(words))] = "new"
            texts.append((len(texts), " ".join(words)))
    texts += [(100, None), (101, ""), (102, "one two"), (103, "one  two"), (104, "x " * 5000)]
    got = {r.doc_id: r.group_id for r in near_copies.find_near_copies(corpus(spark, texts)).collect()}
    group = {i: i for i, _ in texts}
    pairs = [(a, b) for (a, s), (b, t) in itertools.combinations(texts, 2) if s and t and jaccard(bag(s), bag(t)) >= 0.8]
    for _ in texts:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    assert got == group and len(pairs) > 20
    kept = near_copies.drop_near_copies(corpus(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == corpus(spark, texts).columns


def test_links_between_copies_that_their_hub_does_not_reach(spark):
    """Each family's texts differ from its original too much, but in pairs they are near copies."""
    rng = random.Random(5)
    texts = []
    for family in range(2):
        base = prose(rng, 150).split()
        texts.append((len(texts), " ".join(base)))
        texts += [(len(texts) + k, " ".join(base[:148 - k] + prose(rng, 2 + k).split())) for k in range(8)]
        for pair in range(6):
            far = prose(rng, 25).split() + base[25:]
            texts += [(len(texts), " ".join(far)), (len(texts) + 1, " ".join(far[:-8] + prose(rng, 8).split()))]
    bags = {i: bag(t) for i, t in texts}
    group = {i: i for i in bags}
    pairs = [(a, b) for a, b in itertools.combinations(bags, 2) if jaccard(bags[a], bags[b]) >= 0.8]
    for _ in range(6):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r.group_id for r in near_copies.find_near_copies(corpus(spark, texts)).collect()}
    assert got == group and len(set(group.values())) == 14


def test_two_near_copies_among_many_pages_that_neither_is_like(spark):
    """All texts of a family share 175 shingles; two of them have 21 more each, the other 40 share 2 more and have 21 of their own."""
    rng = random.Random(6)
    texts, want = [], {}
    for family in range(4):
        common, extra = prose(rng, 179), prose(rng, 2)
        for k in range(42):
            want[len(texts)] = family * 42 + (2 if k > 1 else 0)
            texts.append((len(texts), f"{common} {extra if k > 1 else ''} {prose(rng, 21)}"))
    got = {r.doc_id: r.group_id for r in near_copies.find_near_copies(corpus(spark, texts)).collect()}
    assert got == want


def test_upper_bound_of_similarity():
    rng = np.random.default_rng(7)
    for most in (1, 5):
        sets = [(np.sort(rng.choice(40, 25, replace=False)).astype(np.uint64), rng.integers(1, most + 1, 25)) for _ in range(12)]
        exact = np.array([[near_copies.probability_jaccard(a, b) for b in sets[5:]] for a in sets[:5]])
        bound = near_copies.most_alike(sets[:5], sets[5:])
        assert (bound >= exact - 1e-12).all() and (most > 1 or np.allclose(bound, exact))


def test_exact_similarity_of_weighted_sets():
    rng = np.random.default_rng(3)
    for _ in range(20):
        a, b = ({int(k): int(rng.integers(1, 9)) for k in rng.choice(12, 7, replace=False)} for _ in range(2))
        arrays = [(np.array(sorted(s), dtype=np.uint64), np.array([s[k] for k in sorted(s)])) for s in (a, b)]
        assert near_copies.probability_jaccard(*arrays) == pytest.approx(jaccard(Counter(a), Counter(b)))


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(4)
    shared, own = rng.integers(0, 1 << 62, 600, dtype=np.uint64), rng.integers(0, 1 << 62, 200, dtype=np.uint64)
    rows = np.concatenate([np.zeros(700, dtype=np.int64), np.ones(700, dtype=np.int64)])
    registers = near_copies.signatures(rows, np.concatenate([shared, own[:100], shared, own[100:]]), np.ones(1400), 2)
    assert abs((registers[0] == registers[1]).mean() - 600 / 800) < 0.15


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def brute_lines(texts, least):
    key = lambda line: line.strip(b" \t\n\x0b\x0c\r").lower()
    docs = defaultdict(set)
    for i, t in texts:
        for line in (t or "").encode().split(b"\n"):
            docs[key(line)].add(i)
    for i, t in texts:
        lines = (t or "").encode().split(b"\n")
        yield i, [not key(line) or len(docs[key(line)]) < least for line in lines], lines


def test_shared_lines(spark):
    texts = [(i, f"own {i}\n  Shared LINE\t\nÉtat\n\n") for i in range(4)] + [(4, "shared line"), (5, None), (6, ""), (7, "état\nÉtat"), (7, "état\nÉtat")]
    got = {(r.doc_id, r.n_lines, r.n_dropped, zlib.decompress(r.keep_bits)) for r in repeated_lines.keep_bitmaps(corpus(spark, texts), 4).collect()}
    want = list(brute_lines(texts, 4))
    assert got == {(i, len(keep), keep.count(False), np.packbits(keep).tobytes()) for i, keep, _ in want}
    cut = repeated_lines.drop_common_lines(corpus(spark, texts), 4)
    assert sorted((r.doc_id, r.text or "") for r in cut.collect()) == sorted(
        (i, b"\n".join(x for x, k in zip(lines, keep) if k).decode()) for i, keep, lines in want)
    assert cut.columns == corpus(spark, texts).columns
    first = repeated_lines.keep_bitmaps(corpus(spark, texts), 4, keep_first=True)
    assert sum(r.n_dropped for r in first.collect()) == sum(keep.count(False) for i, keep, _ in want[:-1]) - 2


def test_one_of_many_equal_documents_keeps_its_text(spark):
    text = "first line\nsecond line"
    docs = corpus(spark, [(i, text) for i in range(12)] + [(20, "another text")])
    lines = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in lines.collect() if r.text} == {0: text, 20: "another text"}
    kept = corpus_pipeline.keep_one_of_near_copies(spark, lines, "")
    assert sorted(r.text for r in kept.collect() if r.text) == ["another text", text]


def brute_passages(texts, length):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(d[at:at + length] for _, d in data for at in range(len(d) - length + 1))
    for i, d in data:
        gone = np.zeros(len(d), dtype=bool)
        for at in range(len(d) - length + 1):
            gone[at:at + length] |= seen[d[at:at + length]] > 1
        kept = bytes(np.frombuffer(d, dtype=np.uint8)[~gone])
        yield i, len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length, most_anchors", [(64, 10_000), (200, 10_000), (64, 2), (200, 1)])
def test_repeated_passages(spark, length, most_anchors):
    rng = random.Random(length)
    passages = [prose(rng, n) for n in (10, 15, 33, 40, 80, 300)]
    texts = [(i, " ".join(rng.choice([p[rng.randrange(30):len(p) - rng.randrange(30)] for p in passages] + [prose(rng, rng.randint(1, 60))])
                          for _ in range(rng.randint(1, 6)))) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "z" * (length + 1)), (63, "ab" * length), (64, "é" * length), (65, "é" * length), (66, "q" * length),
              (67, passages[-1]), (67, passages[-1]), (68, "\x00" * 90 + passages[3]), (69, "\x00" * 95 + passages[3])]
    got = repeated_passages.remove_repeated_passages(corpus(spark, texts), length, most_anchors)
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(brute_passages(texts, length))


def test_surroundings_of_a_common_phrase_are_not_gathered(spark, monkeypatch):
    """A phrase stands in 60 texts that differ around it, but for two. No task may compare more than 5 of its surroundings."""
    def counted(length, compare=repeated_passages._compare):
        inner = compare(length)

        def run(batches):
            read = list(batches)
            most = max(Counter(x for batch in read for x in batch["gram"].to_pylist()).values(), default=0)
            assert most <= 5, f"{most} surroundings"
            yield from inner(iter(read))

        return run

    monkeypatch.setattr(repeated_passages, "_compare", counted)
    rng = random.Random(8)
    phrase, same = prose(rng, 12), prose(rng, 40)
    texts = [(i, f"{prose(rng, 40)} {phrase} {same if i < 2 else prose(rng, 40)}") for i in range(60)]
    got = sorted(tuple(r)[:5] for r in repeated_passages.remove_repeated_passages(corpus(spark, texts), 200, 5).collect())
    assert got == sorted(brute_passages(texts, 200)) and sum(r[2] > 0 for r in got) == 2


def test_short_texts_have_no_repeated_passages(spark):
    texts = [(i, "short text " * 9) for i in range(40)]
    got = repeated_passages.remove_repeated_passages(corpus(spark, texts))
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(brute_passages(texts, 200))


def test_prefix_intervals_of_a_small_suffix_array():
    # banana: a, ana, anana, banana, na, nana
    assert sorted(map(tuple, repeated_passages.prefix_intervals(np.array([0, 1, 3, 0, 0, 2])).tolist())) == [(0, 2, 1), (1, 2, 3), (4, 5, 2)]


@pytest.mark.parametrize("operator", [exact_copies.find_exact_copies, near_copies.find_near_copies, near_copies.drop_near_copies,
                                      repeated_lines.keep_bitmaps, repeated_lines.drop_common_lines, repeated_passages.remove_repeated_passages])
def test_empty_tables(spark, operator):
    assert operator(corpus(spark, [(1, "x")]).filter(F.lit(False))).count() == 0
