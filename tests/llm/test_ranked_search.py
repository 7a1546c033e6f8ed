"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm.ranked_search import best_documents, rank_documents, search_benchmark
from ledgerlake.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranked(docs, queries, limit=10):
    """(item_id, rank, key, score) of the best documents by scoring all of them."""
    found = [(key, Counter(terms(text))) for key, text in docs]
    held = Counter(t for _, counts in found for t in counts)
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for key, counts in found:
            length = 10 + 90 * counts.total() * n_docs // max(n_terms, 1)
            score = 0
            for t in wanted & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
            if score > 0:
                scores.append((-score, key))
        out += [(item, k + 1, key, -score) for k, (score, key) in enumerate(sorted(scores)[:limit])]
    return out


def same(result, expected):
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_odd_rows_ties_and_clashing_columns(spark):
    # Texts made up for the test.
    docs = [(1, "red fox"), (2, "Red FOX fox"), (3, None), (4, ""), (5, "red fox"), (6, "été, 7x 7x"), (7, "fox " * 3000 + "rare"), (8, "!?")]
    asked = [("a", "fox"), ("b", "ÉTÉ été 7x"), ("c", None), ("d", "rare red"), ("d", "fox"), (None, "red"), ("e", "absent")]
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id bigint, text string, item_id string, score int")
    queries = spark.createDataFrame([(*row, 0) for row in asked], "item_id string, text string, rank int")
    same(rank_documents(table, queries, limit=3), ranked(docs, asked, 3))
    same(rank_documents(table, queries, limit=3, pass_bytes=100), ranked(docs, asked, 3))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red")], "doc_id bigint, text string")
    queries = spark.createDataFrame([("a", "red")], "item_id string, text string")
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0


def test_reading_stops_early_with_exact_scores():
    random.seed(3)
    lists = []
    for _ in range(8):
        docs = np.array(random.sample(range(3000), 2000))
        lists.append((docs, np.sort(np.array([random.choice([1, 2, 50, 900]) for _ in docs]))[::-1]))
    total = np.zeros(3000, np.int64)
    for docs, impacts in lists:
        total[docs] += impacts
    order = np.arange(3000)[::-1]
    best, scores = best_documents(lists, order, 10)
    expected = sorted(range(3000), key=lambda d: (-total[d], order[d]))[:10]
    assert best.tolist() == expected and scores.tolist() == total[expected].tolist()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_benchmark_over_the_tables(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = [tuple(r) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, tables, "benchmark").select("item_id", "text").collect()]
    same(search_benchmark(spark, tables), ranked(docs, items))
