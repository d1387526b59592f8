"""The text operators against brute-force versions, library results and round trips on small rows."""

from __future__ import annotations

import os
import random
import re
import struct

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from granary.llm.components import components
from granary.llm.entropy import BlockCodec, scaled_frequencies
from granary.llm.license_scan import BSD_CLAUSES, NOTICES, NoticeIndex, find_licenses
from granary.llm.near_duplicates import link_documents
from granary.llm.packing import near_equal_windows, pack, token_pieces
from granary.llm.phrase_fingerprints import fingerprint_documents
from granary.llm.repeated_text import without_repeats
from granary.llm.sentence_pieces import CharacterMap, encode_pieces
from granary.llm.suffixes import suffix_order
from granary.llm.token_counts import UnigramCounter, count_tokens
from granary.llm.token_files import read_token_files, write_token_files
from granary.llm.toxicity import fit, marginals, score_toxicity, train_toxicity, without_toxic
from granary.llm.vector_duplicates import bucket_keys, link_vectors

SCHEMA = "doc_id long, text string, score string, kept string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, words: int) -> str:
    """Made-up words, for the tests alone."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(words))


TEXTS = [prose(1, 60), prose(2, 80), None, "", "x", "  two\n\nwords. ", prose(3, 40) + " " + prose(1, 60)[30:260], prose(1, 60), "ab" * 300, "日本語 テスト　<|endoftext|> ▁!", prose(4, 4000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with further columns whose names clash with results."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [(i, t, "s", None) for i, t in enumerate(TEXTS)]
    yield spark.createDataFrame(rows, SCHEMA).repartition(3)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    for n in [*range(12), 200, 301, 302]:
        text = rng.integers(1, 4, n)
        assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_repeats_match_a_scan_of_all_strings(docs, empty):
    found = {r.doc_id: r for r in without_repeats(docs.select("doc_id", "text")).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        body = (text or "").encode()
        covered = np.zeros(len(body), dtype=bool)
        for at in range(len(body) - 99):
            covered[at : at + 100] |= body[at : at + 100] in seen
            seen.add(body[at : at + 100])
        assert found[i].kept == bytes(b for b, c in zip(body, covered) if not c)
        assert sum(b - a for a, b in zip(found[i].starts, found[i].ends)) == covered.sum()
    assert without_repeats(empty.select("doc_id", "text")).count() == 0


def test_repeats_can_leave_whole_characters(spark):
    body = "é" * 60 + prose(5, 30)
    rows = spark.createDataFrame([(1, body), (2, "x" + body), (3, body[:70])], "doc_id long, text string")
    for r in without_repeats(rows, whole_characters=True).collect():
        r.kept.decode()


def test_windows_hold_each_piece_once(docs, empty):
    pieces = token_pieces(docs, tokenizer("byte_bpe_50k.json"), 0, 64)
    rows = pack(pieces, 64, len(TEXTS)).collect()
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    windows: dict = {}
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in own for x in struct.unpack(f"<{r.length}I", r.ids)]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in windows.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert pack(token_pieces(empty, tokenizer("byte_bpe_50k.json"), 0, 64), 64, 0).count() == 0


def test_differencing_fills_windows():
    sizes = np.random.default_rng(1).integers(1, 512, 600).tolist()
    windows = near_equal_windows(sizes, 1024)
    assert sorted(i for _, members in windows for i in members) == list(range(600))
    assert all(total == sum(sizes[i] for i in members) <= 1024 for total, members in windows)
    assert sum(sizes) / (1024 * len(windows)) > 0.97


def test_marginals_match_enumeration():
    own, pairs = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[1.0, 0.4], [0.7, 2.0]])
    first = np.array([True, False, False, True])
    total, toxic = 0.0, np.zeros(4)
    for states in np.ndindex(2, 2, 2, 2):
        weight = np.exp(own @ states) * pairs[states[0], states[1]] * pairs[states[1], states[2]]
        total += weight
        toxic += weight * np.array(states)
    assert np.allclose(marginals(own, first, pairs)[0], toxic / total, atol=1e-6)


def test_toxic_documents_are_found_and_dropped(spark, docs):
    # Made up for the test: "vile" marks a toxic text.
    texts = [prose(i, 30) + f" you {('vile', 'nice')[i % 4 > 0]} thing and {('vile', 'kind')[i % 4 > 0]} person" for i in range(400)]
    model = fit(texts[:300], np.array([i % 4 == 0 for i in range(300)]).astype(int))
    rows = spark.createDataFrame(list(enumerate(texts))[300:], "doc_id long, text string")
    scored = {r.doc_id: r for r in score_toxicity(rows, model).collect()}
    assert all((r.score >= 0.5) == (i % 4 == 0) for i, r in scored.items())
    assert {texts[300][a:b] for a, b in zip(scored[300].starts, scored[300].ends)} == {"vile"}
    assert {r.doc_id % 4 for r in without_toxic(rows, model).collect()} == {1, 2, 3}
    assert score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count() == len(TEXTS)
    assert without_toxic(docs, model).columns == docs.columns
    assert fit(["a", "b"], np.zeros(2, dtype=int)).score(np.zeros(1))[0] < 0.5


def test_rare_toxic_words_are_learned_from_eight_thousand_labels(spark):
    # Made up for the test: "vile" is common in toxic texts, "gruesome" is in four of them.
    rare = {500, 2500, 4500, 6500}
    rows = [(i, "a " + ("gruesome" if i in rare else "vile" if i % 10 == 1 else "kind") + " person", int(i in rare or i % 10 == 1)) for i in range(8000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    assert model.weight("gruesome") > model.weight("kind")


def test_blocks_decode_from_any_place():
    ids = (np.random.default_rng(2).zipf(1.3, 700_000) % 49_000).astype(np.uint32)
    codec = BlockCodec(scaled_frequencies(np.bincount(ids)))
    block = codec.encode(ids)
    assert (codec.decode(block) == ids).all()
    assert (codec.decode(block, 600_001, 600_011) == ids[600_001:600_011]).all()
    assert len(codec.decode(codec.encode(ids[:0]))) == 0
    with pytest.raises(ValueError):
        codec.decode(block[:-1] + bytes([block[-1] ^ 1]))


def test_token_files_return_what_was_written(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    library.encode_special_tokens = True
    write_token_files(docs, str(tmp_path / "a"), tokenizer("word_bpe_49k.json"), 1)
    start = 0
    for r, text in zip(read_token_files(spark, str(tmp_path / "a")).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.start, list(struct.unpack(f"<{r.n_tokens}I", r.ids))) == (start, ids)
        start += len(ids)
    write_token_files(empty, str(tmp_path / "b"), tokenizer("word_bpe_49k.json"), 1)
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_pieces_match_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for r in encode_pieces(docs, tokenizer("piece_bpe_32k.model")).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode(text)
        assert r.decoded == library.decode(r.ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(r.starts, r.ends)) == text.encode()
    assert encode_pieces(empty, tokenizer("piece_bpe_32k.model")).count() == 0


def test_character_map_finds_longest_prefixes():
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    library = SentencePieceNormalizer(rule_name="nfkc")
    model = ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    found = CharacterMap(model.normalizer_spec.precompiled_charsmap)
    assert found.longest("ﬁx".encode(), 0) == (3, b"fi")
    assert found.longest("é".encode(), 0) == (3, "é".encode())
    assert found.longest(b"plain", 0) is None


def test_fingerprints_compare_with_the_next_document(docs, empty):
    rows = fingerprint_documents(docs).orderBy("doc_id").collect()
    texts = [t or "" for t in TEXTS]
    assert [r.n_chars for r in rows] == list(map(len, texts))
    assert rows[0].fingerprint == rows[7].fingerprint != rows[1].fingerprint
    assert rows[2].near_next == 1.0 and rows[0].near_edited > rows[0].near_next
    assert fingerprint_documents(empty).count() == 0


def test_license_notices_may_have_changed_words(spark, docs):
    rows = spark.createDataFrame(
        [(1, "Code. Released under the MIT License. More"), (2, "this work is LICENSED under a GNU General Public License, version 3"), (3, "a license to sing"), (4, None)], "doc_id long, text string"
    )
    found = [(r.doc_id, r.license, r.start, r.end) for r in find_licenses(rows).orderBy("doc_id").collect()]
    assert found == [(1, "MIT", 6, 36), (2, "GPL-3.0", 0, 67)]
    assert find_licenses(docs).count() == 0


def test_licenses_with_much_the_same_words_are_told_apart():
    # Notices and prose made up for the test.
    published = "under the terms of the GNU {} General Public License as published by the Free Software Foundation, either version {} of the License, or any later version"
    clauses = BSD_CLAUSES.replace("{", "").replace("}", "")
    expected = {
        "it " + published.format("", "3"): ["GPL-3.0"],
        "it " + published.format("Lesser", "3"): ["LGPL-3.0"],
        "it " + published.format("Lesser", "2.1"): ["LGPL-2.1"],
        "it " + published.format("Affero", "3"): ["AGPL-3.0"],
        "This work is licensed under the GNU General Public License.": ["GPL"],
        clauses + " This software is provided as is": ["BSD-2-Clause"],
        clauses + " 3. Neither the name of the museum nor the names of its contributors may be used": ["BSD-3-Clause"],
        "Released under the BSD License": ["BSD"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-SA 3.0.": ["CC-BY-NC-SA-3.0"],
        "The song was released under the old license": [],
        "This work is licensed under the general rules of a public body, version 3": [],
    }
    index = NoticeIndex(NOTICES)
    assert {text: [hit[0] for hit in index.find(text)] for text in expected} == expected


def test_license_tags_titles_and_short_notices_are_found():
    # Notices and prose made up for the test.
    expected = {
        "// SPDX-License-Identifier: MIT\nint main": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "MIT License\n\nCopyright (c) 2021 Some Person": ["MIT"],
        "The MIT License (MIT)\n\nCopyright © 2021 Some Person": ["MIT"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n": ["GPL-3.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n": ["LGPL-3.0"],
        "Apache License\n  Version 2.0, January 2004": ["Apache-2.0"],
        "Available under the Apache 2.0 license": ["Apache-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "We talked about the MIT license and the GNU General Public License for an hour": [],
        "An identifier for the license is missing; the Apache is a river boat, version 2": [],
        "The songs were released into the public domain in January 2004": [],
        "Materials are made available under the terms of the public library": [],
        "Distributed under the boost of a software grant, version 1.0": [],
    }
    index = NoticeIndex(NOTICES)
    assert {text: [hit[0] for hit in index.find(text)] for text in expected} == expected


def naive_license_hits(text: str) -> set[str]:
    """Licenses of which a notice stands in the text word for word, by comparing every notice at every place."""
    words = re.findall(r"\w+", text.lower())
    found = set()
    for name, notices in NOTICES.items():
        for notice in notices:
            own = re.findall(r"\w+", notice.lower())
            if any(words[i : i + len(own)] == own for i in range(len(words) - len(own) + 1)):
                found.add(name)
    return found


def test_every_license_notice_is_found_within_prose():
    index = NoticeIndex(NOTICES)
    for seed, (name, notices) in enumerate(NOTICES.items()):
        for notice in notices:
            text = f"{prose(seed, 30)} {re.sub('[{}]', '', notice)} {prose(seed + 1, 30)}"
            hits = index.find(text)
            assert len(hits) == 1 and hits[0][1] == 1.0, (name, notice, hits)
            assert name in naive_license_hits(text) and hits[0][0] in naive_license_hits(text)
    assert not index.find(prose(1, 2000))


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    rng = random.Random(7)
    base = prose(9, 150).split()
    texts = list(TEXTS)
    for _ in range(60):  # copies with up to nine changed words: alike to some of the others only
        words = list(base)
        for at in rng.sample(range(150), rng.randint(0, 9)):
            words[at] = f"w{rng.random()}"
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(rows).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
    assert link_documents(empty).count() == 0


def test_one_row_of_near_duplicates_stays_whatever_the_ids(spark):
    one, two, three, four = (prose(seed, 60) for seed in range(20, 24))
    rows = [(1, one, "a"), (1, one, "a"), (None, two, None), (None, two, None), (3, three, "b"), (4, three + " more", "b"), (4, four, "b"), (None, three, "b"), (5, None, "c"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(1, one, "a"), (None, two, None), (3, three, "b"), (4, four, "b"), (5, None, "c"), (None, None, None)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_token_counts_take_the_best_split(docs):
    scores = {"a": -1.0, "b": -1.0, "ab": -1.5, "abc": -9.0, "c": -1.0}
    assert UnigramCounter(scores).counts(["abc", "ab", "abab", "", "é"]) == [2, 1, 2, 0, 2]
    rows = count_tokens(docs, tokenizer("piece_bpe_32k.model")).where("n_tokens >= n_words").count()
    assert rows == len(TEXTS)


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16))
    vectors = [(i, (centres[i % 6] + 0.12 * rng.standard_normal(16)).tolist(), i % 2) for i in range(120)]
    vectors += [(200, vectors[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, vectors[0][1], None), (205, [None] * 16, 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")).collect()}
    sound = [v for v in vectors if v[0] <= 200]
    x = np.array([v[1] for v in sound], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (np.array([v[2] for v in sound])[:, None] == np.array([v[2] for v in sound]))
    counts = linked.sum(axis=1) - 1
    assert all(found[v[0]][0] <= n for v, n in zip(sound, counts))
    assert sum(found[v[0]][0] for v in sound) >= 0.9 * counts.sum() > 0
    assert all(found[i] == (0, i) for i in range(201, 206))


def test_pairs_at_the_least_cosine_share_a_bucket():
    rng = np.random.default_rng(5)
    one, other = rng.standard_normal((2, 20_000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    labels = np.zeros(len(one), dtype=int)
    near = 0.93 * one + np.sqrt(1 - 0.93**2) * other
    assert (bucket_keys(one, labels) == bucket_keys(near, labels)).any(axis=1).mean() > 0.99


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}
