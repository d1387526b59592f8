"""Ranked search against scores worked out for every query and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from granary.llm import lexical_search
from granary.llm.lexical_search import rank_documents

WORDS = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_scores(docs: list, queries: list, best: int) -> dict:
    words = [Counter(WORDS.findall((text or "").translate(LOWER))) for _, text in docs]
    total = [sum(w.values()) for w in words]
    n, length = sum(t > 0 for t in total), sum(total)
    df = Counter(t for w in words for t in w)
    asked = defaultdict(set)
    for query, text in queries:
        asked[query] |= set(WORDS.findall((text or "").translate(LOWER)))
    found = {}
    for query, terms in asked.items():
        scores = []
        for (doc_id, _), w, t in zip(docs, words, total):
            m = 10 + 90 * t * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1))) * (10**9 * w[x] // (1000 * w[x] + 8 * m)) for x in terms if x in w)
            if score:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        if scores:
            found[query] = [(s[3], -s[0]) for s in sorted(scores)[:best]]
    return found


@pytest.mark.parametrize(("block", "bundle"), [(16_000, 500), (50, 3)])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "BUNDLE_QUERIES", bundle)
    rng = random.Random(4)
    # Made-up words, some in most texts and some in few; copies give equal scores.
    vocabulary = [f"{a}{b}" for a in ("Re", "é", "zu", "4") for b in range(60)]
    texts = [rng.choice(" \n,.-").join(rng.choices(vocabulary, [1 / (i + 1) for i in range(240)], k=rng.randint(0, 90))) for _ in range(300)]
    docs = [*enumerate(texts), (400, None), (401, ""), (402, "..."), (None, texts[3]), (3, texts[3]), *((500 + i, texts[5]) for i in range(30))]
    queries = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(10)] + [(1, texts[5]), (20, None), (21, "unheard"), (None, texts[3]), (22, texts[5])]
    rows = rank_documents(
        spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, term string, row long").repartition(3),
        spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id long, text string, weight string"),
    ).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.rank):
        assert r.rank == len(found[r.query_id]) + 1
        found[r.query_id].append((r.doc_id, r.score))
    assert found == all_scores(docs, queries, 10)


def test_no_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a word")], none.schema)
    assert rank_documents(none, one).count() == rank_documents(one, none).count() == 0
