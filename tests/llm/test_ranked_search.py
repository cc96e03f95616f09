"""Ranked search against scoring every document by its definition; all texts are made up for the tests."""

import math
import random
import re

import numpy as np
import pytest

from reelrank.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id int"


def plain_terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, top):
    terms = [(doc, plain_terms(text)) for doc, text, _ in docs]
    full = [t for _, t in terms if t]
    n_docs, n_words, rows = len(full), sum(map(len, full)), []
    for item, text in {(i, t) for i, t, _ in items}:
        scored = []
        for doc, own in terms:
            total = 0
            for term in set(plain_terms(text)):
                df, tf = sum(term in t for t in full), own.count(term)
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                total += w * (10**9 * tf // (1000 * tf + 20 * (50 + 50 * len(own) * n_docs // n_words)))
            if total > 0:
                scored.append((-total, doc is None, doc or 0, doc))
        scored.sort()
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(scored[:top], 1)]
    return sorted(rows, key=str)


def made_up_tables(count):
    draw = random.Random(count)
    text = lambda n: " ".join(draw.choices(["the", "Cat", "dog-sat", "Größe", "ÑA", "x1", "of,", "42", "?"], range(9, 0, -1), k=n))
    docs = [(i, text(draw.choice([0, 3, 8, 60])), "x") for i in range(count)]
    docs += [(i, docs[0][1], None) for i in (-5, 700, 701, 701, None)] + [(800, None, ""), (801, "the " * 3000, "")]
    items = [(i, text(draw.choice([0, 1, 4, 12])), 0) for i in range(30)]
    return docs, items + [(2, "the cat", 0), items[3], (None, "dog", 1), (31, None, 1), (32, "unheardof", 1)]


@pytest.mark.parametrize("top, tile_terms, pass_bytes", [(50, 2048, 1 << 22), (3, 2, 400)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, top, tile_terms, pass_bytes):
    monkeypatch.setattr(rs, "TILE_TERMS", tile_terms)
    monkeypatch.setattr(rs, "PASS_BYTES", pass_bytes)
    docs, items = made_up_tables(150)
    got = rs.best_documents(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), top)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, items, top)


def test_empty_tables(spark):
    docs, items = made_up_tables(3)
    full, asked = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    assert rs.best_documents(full.limit(0), asked).collect() == []
    none = rs.best_documents(full, asked.limit(0))
    assert none.collect() == [] and none.dtypes == rs.best_documents(full, asked).dtypes


def test_best_keeps_ties_by_lowest_id():
    best = rs.Best(1, 2)
    for docs in ([9, 8], [7, 3], [5, 4]):
        best.limit = 0
        best.add(0, np.array([[5], [5]]), np.array(docs))
    assert best.kept().tolist() == [[0, 0], [-5, -5], [3, 4]]
