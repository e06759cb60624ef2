"""Token counts, tokenizer alignment and the manifest against brute-force versions. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import manifest, pieces, token_alignment, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE, WORD, PIECE = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "  two  spaces ", "\n\n a\n b", "a\n b\t c", "don't  stop now x", "a" * 3000, "你好 мир 🙂🙂 é", "x<|endoftext|> y <|endoftext|>",
       "\x1cfile sep \x1c x", "word " * 2000, "tab\tin \tline", " lead", "trail ", "x \n y", "Ａ ½ ▁mark", "same text", "same text", "SAME text",
       "nul \0 byte", "é ́x", "<|ENDOFTEXT|> <|endoftext|>", " nbsp   x"]


def random_texts(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeghiklmnorstuäñß.,'1", k=rng.randint(1, 12)))
    return ["".join(word() + rng.choice([" "] * 8 + ["  ", "\n", " \n", "\t"]) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, digest string, n_bytes int")


@pytest.mark.parametrize("path", [BYTE, WORD, PIECE])
def test_counts_equal_those_of_the_library(spark, tmp_path, path):
    texts = ODD + random_texts(200, 3)
    if path == PIECE:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        want = [len(model.encode(t or "")) for t in texts]
    else:
        model = Tokenizer.from_file(path)
        want = [len(model.encode(t or "", add_special_tokens=False).ids) for t in texts]
    docs = table(spark, texts).unionByName(spark.createDataFrame([(None, "same text", "", 0), (3, "a b", "", 0), (3, "a b", "", 0)], "doc_id long, text string, digest string, n_bytes int"))
    got = token_counts.count_tokens(docs, path, str(tmp_path / "cache"), limit=40).collect()
    assert len(got) == len(texts) + 3
    assert {tuple(r) for r in got if r.doc_id not in (None, 3)} == {
        (i, len((t or "").encode()), n, n > 40) for i, (t, n) in enumerate(zip(texts, want)) if i != 3}


def test_only_texts_without_a_stored_count_are_encoded(spark, tmp_path):
    cache = str(tmp_path / "cache")
    rows = lambda: spark.read.parquet(cache).count()
    token_counts.count_tokens(table(spark, ["one", "two", "one", None, ""]), BYTE, cache)
    assert rows() == 3
    first = {r.digest: r.n_tokens for r in spark.read.parquet(cache).collect()}
    again = token_counts.count_tokens(table(spark, ["two", "three four", "one"]), BYTE, cache)
    assert rows() == 4 and {r.digest: r.n_tokens for r in spark.read.parquet(cache).collect()}.items() >= first.items()
    assert sorted(r.n_tokens for r in again.collect()) == [1, 1, 2]
    token_counts.count_tokens(table(spark, ["One", "one"]), WORD, cache)  # another tokenizer, which lower-cases
    assert rows() == 5
    # An append that was repeated changes nothing.
    spark.read.parquet(cache).coalesce(1).write.parquet(str(tmp_path / "copy"))
    spark.read.parquet(str(tmp_path / "copy")).write.mode("append").parquet(cache)
    assert token_counts.count_tokens(table(spark, ["two", "one"]), BYTE, cache).count() == 2


def test_pieces_start_anew_when_full():
    counter = token_counts.TokenCounter(BYTE)
    counter.pieces.most = 50
    texts, model = random_texts(60, 4), Tokenizer.from_file(BYTE)
    got = [int(counter.count([t])[0]) for t in texts]
    assert got == [len(model.encode(t, add_special_tokens=False).ids) for t in texts]
    assert pieces.per_text(np.array([5, 6, 7]), np.array([1, 2])).tolist() == [5, 13]


def aligned_by_hand(texts):
    """Groups and links of each text, found token by token."""
    byte_model, piece_model = Tokenizer.from_file(BYTE), sentencepiece.SentencePieceProcessor(model_file=PIECE)
    byte_model.encode_special_tokens = True
    out = []
    for text in texts:
        a, b = [], []
        if text:
            found = byte_model.encode(" " + text, add_special_tokens=False)
            starts = np.cumsum([0] + [len(c.encode()) for c in " " + text])
            # A character that several tokens share is told apart by the vocabulary's own decoder.
            table_ = {c: i for i, c in enumerate(bytes_in_order())}
            a = [(i, bytes(table_[c] for c in byte_model.id_to_token(i))) for i in found.ids]
            assert sum(len(x) for _, x in a) == starts[-1]
            b = [(i, bytes([int(p[3:5], 16)]) if piece_model.is_byte(i) else p.replace("▁", " ").encode())
                 for i, p in zip(piece_model.encode(text), piece_model.encode(text, out_type=str))]
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            out.append(([], [], []))
            continue
        def spans(side):
            at, found = 0, []
            for i, x in side:
                found.append((i, at, at + len(x)))
                at += len(x)
            return found
        a, b = spans(a), spans(b)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, low = [], 0
        for cut in cuts:
            groups.append(",".join(str(i) for i, s, _ in a if low <= s < cut) + "|" + ",".join(str(i) for i, s, _ in b if low <= s < cut))
            low = cut
        near = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        out.append((groups, near, (len(a), len(b))))
    return out


def bytes_in_order():
    """The character that stands for each byte value in a byte-level vocabulary."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def test_alignment_equals_a_search_over_all_token_pairs(spark):
    texts = [t and t[:400] for t in ODD] + random_texts(120, 5)
    want = aligned_by_hand(texts)
    count = Counter(pair for _, near, _ in want for pair in near)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    docs = table(spark, texts).repartition(3)
    got = {r.doc_id: r for r in token_alignment.align_tokenizers(docs, BYTE, PIECE).collect()}
    assert len(got) == len(texts) and sum(not groups for groups, *_ in want) >= 3
    for i, (groups, near, sizes) in enumerate(want):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(got[i]) == (i, *(sizes or (0, 0)), len(groups), len(near), sum(count[p] == best[p[1]] for p in near),
                                 sum(count[p] for p in near), digest), texts[i]


def test_pieces_are_encoded_in_runs_and_aligned_as_if_alone(monkeypatch):
    texts = [t or "" for t in ODD] + random_texts(120, 6) + ["plain words " * 3 + "▁mark " + "more words"]
    rows = {}
    for most in (1, 100):
        monkeypatch.setattr(token_alignment, "PIECES_IN_RUN", most)
        rows[most] = token_alignment.Aligner(BYTE, PIECE).align(list(range(len(texts))), texts).drop_columns(["slice"])
    assert rows[1].equals(rows[100])
    both, passed = token_alignment.Aligner(BYTE, PIECE), []
    both.encode = [lambda texts, encode=encode: passed.extend(texts) or encode(texts) for encode in both.encode]
    both.align([1], [" ".join(f"word{i}" for i in range(1000))])
    assert len(passed) == 20


def test_files_hold_few_slices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 1)
    monkeypatch.setattr(token_alignment, "new_run_dir", lambda *_: str(tmp_path / "slices"))
    docs = table(spark, [f"text {i}" for i in range(50)]).coalesce(1)
    assert token_alignment.align_tokenizers(docs, BYTE, PIECE).count() == 50
    rows = [pq.read_metadata(file).num_rows for file in (tmp_path / "slices").glob("*.parquet")]
    assert sum(rows) == 50 and max(rows) <= 8


def test_pointers_end_at_the_last_token_of_a_group():
    rng = np.random.default_rng(2)
    for _ in range(50):
        size = int(rng.integers(1, 400))
        a, b = (np.union1d(rng.choice(np.arange(1, size + 1), rng.integers(1, size + 1)), [size]) for _ in range(2))
        both = np.intersect1d(a, b)
        for ends, last in zip((a, b), token_alignment.last_tokens(a, b)):
            assert np.array_equal(b[last], both[np.searchsorted(both, ends)])


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(nodes):
    """Root and, for each node, its siblings from the bottom up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf] += [nodes[j] for j in run if j != k]
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        nodes = [sha(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_tree_built_by_hand(spark, levels):
    sizes = {"en": 150, None: 9, "": 1, "é": 8, "de": 65, "zz": 2}
    rng = random.Random(1)
    rows = [(i, rng.choice([None, "é text", "", f"Text {i}"]), lang, rng.choice(["s", None]), rng.choice([None, 5])) for i, lang in
            enumerate(rng.sample([lang for lang, n in sizes.items() for _ in range(n)], sum(sizes.values())))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("place", F.lit("clash"))
    docs = docs.withColumn("other", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = {r.doc_id: r for r in manifest.build_manifest(docs, "other", levels).collect()}
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {i: sha(write(i), write(source), write(lang), write(n), write(text)) for i, text, lang, source, n in rows}
    trees = {lang: [i for i, _, x, *_ in rows if x == lang] for lang in sizes}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: tree_by_hand([leaves[i] for i in trees[lang]]) for lang in order}
    root, upper = tree_by_hand([built[lang][0] for lang in order])
    assert len(got) == len(rows)
    for lang, more in zip(order, upper):
        for i, path in zip(trees[lang], built[lang][1]):
            r = got[i]
            same = i % 3 != 0 or rows[i][1] is None or rows[i][1] == rows[i][1].lower()
            assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) == (leaves[i], built[lang][0], root, sha(*path, *more), same)
            assert (r.folded_root == root) == same


def test_manifest_of_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "c")], "doc_id long, text string").withColumns(
        {name: F.lit(None).cast("string") for name in ("lang", "source", "n_chars")})
    rows = manifest.build_manifest(docs).collect()
    assert len(rows) == 4 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    one = manifest.build_manifest(docs.limit(1)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == sha()


@pytest.mark.parametrize("operator", [
    manifest.build_manifest, lambda d: token_counts.count_tokens(d, BYTE), lambda d: token_alignment.align_tokenizers(d, BYTE, PIECE)])
def test_empty_tables(spark, operator):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert operator(docs).count() == 0
