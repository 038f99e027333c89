"""Corpus operators against brute force, round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from eventlens.llm import byte_bpe, exact_dedup, language, licenses, line_dedup, near_dup, ngram_model, packing, quality, vector_dedup
from eventlens.llm.components import connected_components
from eventlens.llm.perfect_hash import PerfectHash
from eventlens.session import checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, piece string"
LETTERS = {"en": "the and of ing tion", "de": "der und sch ung keit"}


def _text(rng: random.Random, lang: str = "en", words: int = 60) -> str:
    parts = LETTERS[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    found: dict[int, str | None] = {k: _text(rng, "en" if k % 2 else "de") for k in range(60)}
    shared = "This very line is found in a good many documents."
    for k in range(8):
        found[k] = f"{found[k]}\n  {shared.upper()} \nend {k}"
    found |= {60: None, 61: "", 62: " \n\t", 63: "...", 64: found[20], 65: found[20], 66: found[30] + " more", 67: "x" * 9000,
              68: "Été, don't — 漢字 \U0001f600 <|endoftext|>", 69: _text(rng, words=9000)}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, v, "en" if k % 2 else "de", "s", len(v or ""), "clash", "clash") for k, v in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty, texts):
    groups: dict[str, list[int]] = {}
    for k, v in texts.items():
        groups.setdefault(v or "", []).append(k)
    want = {(k, max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert set(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    weak = (exact_dedup.Polynomial(1, 3),)  # nearly all texts of one length collide
    assert set(map(tuple, exact_dedup.exact_duplicates(docs, polynomials=weak).collect())) == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("round_keys", [1 << 22, 1])
def test_shared_lines(docs, empty, texts, monkeypatch, round_keys):
    monkeypatch.setattr(line_dedup, "ROUND_KEYS", round_keys)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 1 if round_keys == 1 else 1 << 18)
    found = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if "FOUND IN A GOOD" not in line or k == 7]
        assert (found[k].text, found[k].n_lines, found[k].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(1 << 62, size=5000).astype(np.uint64)
    assert sorted(PerfectHash.build(keys).index(keys)) == list(range(5000))


def test_byte_bpe_round_trip(docs, empty, texts):
    coder = byte_bpe.ByteBpe(open(byte_bpe.default_ranks(), "rb").read())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    for r in byte_bpe.decode_texts(byte_bpe.encode_texts(docs)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == other.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    assert byte_bpe.encode_texts(empty).count() == 0


def test_packing(docs, empty, texts):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    rows = packing.pack(packing.token_pieces(docs)).toPandas().sort_values(["doc_id", "piece"])
    for k, own in rows.groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 0]
        assert (own.length[:-1] == 2048).all()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 2048
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // 2048)
    assert packing.pack(packing.token_pieces(empty)).count() == 0


def test_words_are_tokenised_as_in_their_text():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    rng = random.Random(3)
    # Made-up strings of letters, marks, digits, quotes and white space that tokenizers treat specially.
    odd = ["", "İ!", "don't.' $$$ end%%%", *("".join(rng.choices("ab'sdltveZ.,!$ 1\n\té\u0301İßΣ\xa0", k=rng.randrange(40))) for _ in range(3000))]
    words = packing.WordTokenizer(definition)
    for k in range(0, len(odd), 500):
        part = odd[k:k + 500]
        assert words.encode(part) == [np.array(x.ids, "<u4").tobytes() for x in whole.encode_batch(part, add_special_tokens=False)]


def test_languages(docs, empty):
    profiles = language.language_profiles(docs.where("doc_id % 3 != 1"))
    found = {r.doc_id: r for r in language.identify_languages(docs, profiles).collect()}
    assert all(found[k].lang_pred == ("en" if k % 2 else "de") for k in range(1, 60, 3))
    assert all((found[k].lang_pred, found[k].score) == ("und", 0) for k in (60, 61, 62, 63))
    assert language.identify_languages(empty, language.language_profiles(empty)).count() == 0


def test_near_duplicates(docs, empty, texts):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), v or "")) for k, v in texts.items()}
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in words.items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert near_dup.near_duplicates(empty).count() == 0


def test_shapes_never_overstate_a_difference():
    rng = np.random.default_rng(4)
    for size in (1, 40, 1000, 30_000):
        base = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2)
        for shared in (0, size // 2, size):
            one, two = np.unique(base[:size]), np.unique(base[size - shared:2 * size - shared // 3])
            shapes = near_dup._shapes(np.concatenate([one, two]), np.array([0, len(one), len(one) + len(two)]))
            assert near_dup.least_difference(*shapes) <= len(np.setxor1d(one, two))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 51)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(2, 41), 1), 51: 50}


@pytest.mark.parametrize("limits", [{}, {"round_bytes": 3000, "frequent_parts": 50}])
def test_language_model(docs, empty, texts, limits):
    model = ngram_model.train_ngrams(docs.where("doc_id % 5 != 0"), **limits)
    split = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), v or "")), None] for k, v in texts.items()}
    count = Counter(w for k, own in split.items() if k % 5 for w in own)
    total = sum(count.values()) + 0.1 * (len(count) + 1)
    held, base = 0.0, 0.0
    for r in ngram_model.word_scores(ngram_model.score_texts(docs, model), model).collect():
        own = split[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(count[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 0.1) / total) for w in own))
        assert r.score < 0
        held, base = held + r.score, base + r.base_score
    assert held > base
    assert ngram_model.word_scores(ngram_model.score_texts(empty, model), model).count() == 0


@pytest.mark.parametrize("round_bytes", [ngram_model.ROUND_BYTES, 3000])
def test_language_model_tells_rare_words_apart(spark, round_bytes):
    words = [f"w{k}" for k in range(200) for _ in range(1 + k % 2 * 15)]
    random.Random(3).shuffle(words)
    docs = spark.createDataFrame([(" ".join(words[k::20]),) for k in range(20)], "text string")
    model = ngram_model.train_ngrams(docs, round_bytes=round_bytes, frequent_parts=10)
    assert (model.rounds > 1) == (round_bytes == 3000)
    asked = spark.createDataFrame([(k, f"unseen w{k}") for k in range(200)], "k long, text string")
    score = np.array([r.score for r in ngram_model.score_texts(asked, model).orderBy("k").collect()])
    assert np.median(score[1::2]) - np.median(score[::2]) > 0.8  # 16 times as frequent, or 1.2 in log10


def test_scoring_with_a_large_filter_writes_no_texts(spark, docs):
    scores = []
    for limits in ({}, {"round_bytes": 3000}):
        model = ngram_model.train_ngrams(docs, **limits)
        kept = set(os.listdir(checkpoint_dir(spark)))
        scores.append([r.score for r in ngram_model.score_texts(docs, model).orderBy("doc_id").collect()])
        assert set(os.listdir(checkpoint_dir(spark))) == kept
    assert model.rounds > 2
    assert np.mean(scores[1]) == pytest.approx(np.mean(scores[0]), rel=0.02)  # a filter errs now and then


def test_quality(spark, empty):
    rng = random.Random(2)
    rows = [(k, _text(rng) if k % 3 else " | ".join(_text(rng, words=1) for _ in range(50)), "en", "s", 300, "", "") for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, "", "")], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    found = {r.doc_id: r.good for r in quality.score_quality(docs, model).collect()}
    assert all(found[k] == (k % 3 > 0) for k in range(200, 400))
    assert quality.train_quality(empty, labels) is None
    assert quality.score_quality(docs, None).where("good").count() == 401


def test_all_unlabelled_documents_teach(spark):
    rng = np.random.default_rng(4)
    text, slots = rng.normal(size=(300, 5)), rng.integers(0, 64, (300, 2)).astype(np.uint8)
    views = [text, quality.metadata_view(slots)]
    unlabelled = spark.createDataFrame([(a.tobytes(), b.tobytes()) for a, b in zip(text, slots)], "text binary, metadata binary").repartition(5)
    weights = [rng.normal(size=6), rng.normal(size=65)]
    plain = quality.Logistic(np.array([2.0, 0.0]))
    teachers = [quality.View(quality.Logistic(rng.normal(size=x.shape[1] + 1)), plain) for x in views]
    found = quality._taught_slopes(unlabelled, teachers, weights, 0.8)
    for pupil, (slopes, n) in enumerate(found):
        p = 1 / (1 + np.exp(-teachers[1 - pupil].logit(views[1 - pupil])))
        sure = np.maximum(p, 1 - p) >= 0.8
        x = np.column_stack([views[pupil], np.ones(300)])[sure]
        guess = 1 / (1 + np.exp(-x @ weights[pupil]))
        assert n == sure.sum() > 0
        assert np.allclose(slopes[:, 0], ((p[sure] > 0.5) - guess) @ x)
        assert np.allclose(slopes[:, 1:], sum(g * (1 - g) * np.outer(r, r) for g, r in zip(guess, x)), atol=1e-5)


def test_few_labels_sorted_by_class_calibrate(spark):
    """Every fourth document is bad, so a quarter taken by position alone would hold one class only."""
    docs = spark.createDataFrame([(k, "a plain sentence about rivers" if k % 4 else "| | # # | |", "en", "s", 30, "", "") for k in range(40)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(40)], "doc_id long, quality int")
    found = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert all(r.good == (r.doc_id % 4 > 0) for r in found)


def test_licenses(spark, empty):
    texts = ["a b\nlicensed under the\napache license version 2.0\nc", "Released under the MIT  License!", "free of any notice", None]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = licenses.scan_licenses(docs).collect()
    assert sorted((r.doc_id, r.license, r.line, r.lines) for r in found) == [(0, "Apache-2.0", 1, 2), (1, "MIT", 0, 1)]
    assert licenses.scan_licenses(empty).count() == 0


def test_licenses_within_other_text():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.THRESHOLD)
    prose = "some words of a text " * 30
    for text, want in {
        "Copyright 2020 Foo. Licensed under the MIT License.": [("MIT", 0, 1)],
        f"{prose}Released under the MIT License. {prose}": [("MIT", 0, 1)],
        f"{prose}\n{prose} licensed under the\nApache License, Version 2.0. {prose}Licensed under CC BY 4.0. {prose}":
            [("Apache-2.0", 1, 2), ("CC-BY-4.0", 2, 1)],
        prose: [],
    }.items():
        assert [(m.license, m.line, m.lines) for m in scanner.scan(text)] == want


def test_licenses_of_common_notices():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.THRESHOLD)
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation; either version {} of the License, or any later version.")
    bsd = dict(licenses.TEMPLATES)["BSD-2-Clause"].replace("Redistributions", "\n * Redistributions")
    for text, want in {
        header.format("", 2): ["GPL-2.0"], header.format("", 3): ["GPL-3.0"], header.format("", 9): [],
        header.format("Lesser ", "2.1"): ["LGPL-2.1"], header.format("Lesser ", 3): ["LGPL-3.0"],
        header.format("Affero ", 3): ["AGPL-3.0"], bsd: ["BSD-2-Clause"],
        f"{bsd}\n * Neither the name of Foo nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.": ["BSD-3-Clause"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
    }.items():
        assert [m.license for m in scanner.scan(text)] == want


def test_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres, centres[:20] + rng.normal(size=(20, 16)) * 0.03, centres[:5]])
    rows = [(k, v.tolist(), k % 20 % 2) for k, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None, 1.0], 1), (104, vectors[0].tolist(), None), (105, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    found = {r.vec_id: r for r in vector_dedup.near_vectors(table).collect()}
    assert [found[k].n_links for k in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in range(len(rows))] == near.argmax(axis=1).tolist()
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in range(100, 106))


@pytest.mark.parametrize("beam", [vector_dedup.BEAM, None])
def test_large_group_of_near_vectors_keeps_its_links(spark, monkeypatch, beam):
    monkeypatch.setattr(vector_dedup, "SLICE_ROWS", 50)
    if beam is None:  # no graph search is good enough
        monkeypatch.setattr(vector_dedup, "audit", lambda *_: 0.0)
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(size=32) + rng.normal(size=(500, 32)) * 0.1, rng.normal(size=(500, 32))])
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = np.array([r.n_links for r in vector_dedup.near_vectors(table).orderBy("vec_id").collect()])
    assert true.sum() > 10_000
    assert (found <= true).all()
    assert found.sum() >= (0.95 if beam else 1) * true.sum()


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert good <= {r.doc_id for r in kept.collect()}
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_pipeline_without_languages_keeps_texts(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some text", None), (2, "12 ...", None), (3, None, None), (4, "漢字", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


@pytest.mark.parametrize(("notice", "license"), [
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("This work is licensed under the GNU Affero General Public License, version 2.", None),
    ("Licensed under CC BY-ND 3.0.", None), ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0")])
def test_licenses_are_told_apart_by_a_word(notice, license):
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.THRESHOLD)
    for text in (notice, f"Copyright 2020 by the authors. {notice} All else follows here."):
        assert [m.license for m in scanner.scan(text)] == ([license] if license else [])


def test_a_tokenizer_forgets_words_it_has_not_seen_lately():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    small, large = packing.WordTokenizer(definition, cached_words=10), packing.WordTokenizer(definition)
    for k in range(60):
        text = f"word{k} again, and word{k % 7}"
        assert small.encode([text]) == large.encode([text])
    assert len(small.cache) + len(small.older) <= 40 < len(large.cache)
