"""Phrase mining against counting all phrases in plain Python."""

import re
from collections import Counter

import pytest

from ledgerlake.llm.collocations import document_collocations, mine_collocations
from ledgerlake.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mined(docs, least, limit=2000, longest=5):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[k : k + size])) for k in range(len(words) - size + 1))
    frequent = {key: a for key, a in counts.items() if a >= least}
    inside = set()
    for (lang, words), a in frequent.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                if frequent[lang, words[k : k + size]] <= a:
                    inside.add((lang, words[k : k + size]))
    rows = {}
    for (lang, words), a in frequent.items():
        if len(words) > 1 and (lang, words) not in inside:
            cuts = [(frequent[lang, words[:k]], frequent[lang, words[k:]], k) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for l, r, k in cuts)
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [
        (lang, rank + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in rows.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:limit])
    ]


def same(result, expected):
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_odd_rows(spark):
    # Texts made up for the test.
    docs = [
        ("New York is big. new york, New", "en"), ("new\tyork is  big is big", "en"), ("york new york is big", None),
        (None, "en"), ("", "de"), ("ha " * 2000, "de"), ("é ü é ü\né ü", "de"), ("é ü", None), ("en es es", "en"), ("es en en", "es"), ("new york is big", "en"), ("new york is big", "en"),
    ]
    table = spark.createDataFrame([(*row, 1, "x") for row in docs], "text string, lang string, n int, phrase string")
    for least, limit in ((1, 2000), (2, 2), (3, 2000)):
        same(mine_collocations(table, least, limit=limit), mined(docs, least, limit))
    # A full table of frequent phrases lets all phrases through, with the same result.
    same(mine_collocations(table, 2, filter_bits=1 << 15), mined(docs, 2))
    assert mine_collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_documents(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = [tuple(r) for r in read_table(spark, tables, "documents").select("text", "lang").collect()]
    same(document_collocations(spark, tables), mined(docs, 100))
