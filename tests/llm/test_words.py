"""Sampling by likeness, SentencePiece coding and spelling variants, against brute force and the library."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash

from eventlens.llm import piece_bpe, queries, spans, spelling, target_sampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n long, rank string, ids string, word string, score string"


def _texts() -> dict[int, str | None]:
    """Made-up texts with repeated, empty, very long and odd ones."""
    rng = random.Random(2)
    parts = ["the", "ing", "Tion", "ER", "é", "ß", "und", "0", "漢字"]
    found = {k: " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 60))) for k in range(80)}
    return found | {90: None, 91: "", 92: " \n\t ", 93: "...", 94: found[3], 95: found[3], 96: "x" * 30_000, 97: found[5] * 400,
                    98: "  ▁ a\0b\n\n<s> 😀，", 99: "word " * 20}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, v, 1, "clash", "clash", "clash", "clash") for k, v in _texts().items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_spans_match_the_libraries():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=rng.randint(0, 40))) for _ in range(600)]
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    lengths = np.array([len(x) for x in texts])
    starts = np.cumsum(lengths) - lengths
    assert spans.xxhash64(data, starts, lengths).tolist() == [xxhash.xxh64_intdigest(x) for x in texts]
    assert spans.crc32(data, starts, lengths, 7).tolist() == [zlib.crc32(x, 7) for x in texts]
    for keys in (None, np.full(len(texts), 5, np.uint64)):  # with one key for all, only the bytes tell spans apart
        slots, table = spans.intern(data, starts, lengths, keys)
        assert len(set(zip(texts, slots.tolist()))) == len(set(texts)) == len(set(slots.tolist())) == (table >= 0).sum()


def _features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_sampling_equals_brute_force(spark, docs, empty):
    target = ["the ing Tion", "ering the und", None]
    buckets = lambda texts: Counter(zlib.crc32(f.encode()) % 10_000 for t in texts for f in _features(t))
    s, t = buckets(_texts().values()), buckets(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    want = {}
    for k, text in _texts().items():
        found = _features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        want[k] = [(len(found) + 1) // 2, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((k for k, row in want.items() if row[0] >= 20), key=lambda k: (-want[k][3], k))
    assert len(fit) > 20
    for rank, k in enumerate(fit[:len(fit) * 25 // 100], 1):
        want[k][4] = rank
    benchmark = spark.createDataFrame([(x,) for x in target], "text string")
    got = target_sampling.sample_like(docs, benchmark).select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()
    assert {row[0]: list(row[1:]) for row in got} == want
    assert target_sampling.sample_like(empty, benchmark).count() == 0
    assert target_sampling.sample_like(docs, empty).count() == len(want)


def test_blocks_do_not_change_features(monkeypatch):
    texts = pa.array(["a b c a b", None, "b c"])
    count = lambda: sum(np.bincount(bucket, n, 50) for _, _, bucket, n in target_sampling._features(texts, 50))
    whole = count()
    monkeypatch.setattr(target_sampling, "_BLOCK", 2)
    assert whole.tolist() == count().tolist() and whole.sum() == 12


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_equal_the_library(docs, empty, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    coded = piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs))
    assert [f.name for f in coded.schema] == ["doc_id", "text", "n", "rank", "word", "score", "ids", "decoded"]
    for row in coded.collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids) == (row.text or "").replace("▁", " ")
    assert piece_bpe.decode_pieces(piece_bpe.encode_pieces(empty)).count() == 0


def test_random_texts_encode_as_in_the_library(model, monkeypatch):
    monkeypatch.setattr(piece_bpe, "_WORDS", 50)  # the memory starts anew many times
    monkeypatch.setattr(piece_bpe, "_NEIGHBOURS", 50)
    coder, library = piece_bpe.PieceBpe(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    parts = ["th", "e", "a", "▁", " ", "  ", "   ", "in", "er", "字", "漢", "😀", "\n", "\t", "ing", "S", "12", ".", "ха", "한국", "://", "=="]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert np.frombuffer(coder.encode(text), "<i4").tolist() == library.encode(text), text
    mixed = "a😀" * 20_000  # one word, in which characters with and without a piece take turns
    assert np.frombuffer(coder.encode(mixed), "<i4").tolist() == library.encode(mixed)


def test_any_ids_decode_as_in_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    the, space, byte = map(library.piece_to_id, ["▁the", "▁", "<0x20>"])
    lists = [[], [1, the], [0, the], [byte, the], [space, space, the], [1, space, the], [the, 2, the], [2]]
    rows = spark.createDataFrame([(-1, None), *enumerate(lists)], "doc_id long, ids array<int>")
    got = {r.doc_id: r.decoded for r in piece_bpe.decode_pieces(rows).collect()}
    assert got == {-1: ""} | {k: library.decode(x) for k, x in enumerate(lists)}


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spellings_equal_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(500)} | {"aaaaaa", "aaaaaaa", "bbbbbbbb"}
    counts = {w: 5 ** rng.randint(1, 6) + rng.randint(0, 2) for w in words}
    near = {w: [x for x in words if _one_apart(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in words}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in words}
    left_out = [("xyxyxy", 4), ("short", 90), (None, 9)]
    got = spelling.group_spellings(spark.createDataFrame([*counts.items(), *left_out], "word string, n long")).collect()
    assert any(r.form and r.root != r.form for r in got)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_words_are_counted_over_whole_texts(docs, empty):
    want = Counter(w for t in _texts().values() for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(LOWER)))
    assert dict(map(tuple, spelling.count_words(docs).collect())) == want
    assert spelling.group_spellings(spelling.count_words(empty)).count() == 0


def test_document_queries_have_their_columns(spark, tmp_path, docs, model):
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("text").write.parquet(str(tmp_path / "benchmark.parquet"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in queries.document_pieces(spark, str(tmp_path)).collect()}
    ids = {k: library.encode(v or "") for k, v in _texts().items()}
    assert got == {k: (len(x), digest(",".join(map(str, x))), digest(library.decode(x))) for k, x in ids.items()}
    drawn = queries.documents_like_benchmark(spark, str(tmp_path))
    assert dict(drawn.dtypes) == dict.fromkeys(["doc_id", "n_features", "weight", "score", "rank"], "bigint")
