"""Ranked search against a plain scan of all documents with the same formula."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(_terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _ranking(docs, items, **options):
    return sorted(tuple(row) for row in lexical.best_documents(docs, items, **options).collect())


@pytest.mark.parametrize("leaf", [1, 3, 64])
def test_equals_a_scan_of_all_documents(spark, monkeypatch, leaf):
    """Made-up texts over few words, so that paths, copies and equal scores abound."""
    monkeypatch.setattr(lexical, "LEAF", leaf)
    random.seed(leaf)
    words = ["the", "The", "of", "é", "ÉCOLE", "42", "x", "lake", "stone", "moss", "rare1", "rare2", "rare3"]
    weights = [30, 9, 20, 5, 4, 4, 4, 3, 3, 3, 1, 1, 1]
    docs = [(i, random.choice([" ", "-", "\n"]).join(random.choices(words, weights, k=random.choice([0, 1, 3, 8, 30, 200])))) for i in range(300)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(80)] + [(2000, None), (2001, ""), (2002, "?!")]
    items = [(i, " ".join(random.choices(words, k=random.randint(1, 9)))) for i in range(12)] + [(50, None), (51, "nowhere"), (52, "the the of")]
    got = _ranking(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                   spark.createDataFrame(items, "item_id long, text string"), k=10, block=4)
    assert got == plain_ranking(docs, items, 10)


def test_corpus_items(spark, sf_small):
    docs, items = (spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")) for name in ("documents", "benchmark"))
    expected = plain_ranking([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()], 50)
    assert _ranking(docs, items) == expected


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "lake"), (None, "lake"), (1, "lake"), (2, "stone")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "lake"), (7, "lake"), (None, "Lake stone")], "item_id long, text string")
    rows = lexical.best_documents(docs.withColumn("score", docs.doc_id), items.withColumn("rank", items.item_id)).collect()
    assert [(r["rank"], r["doc_id"]) for r in sorted(rows, key=lambda r: r["rank"]) if r["item_id"] == 7] == [(1, 1), (2, None), (3, None)]
    assert len([r for r in rows if r["item_id"] is None]) == 4
    assert lexical.best_documents(docs.limit(0), items).collect() == []
    assert lexical.best_documents(docs, items.limit(0)).collect() == []
