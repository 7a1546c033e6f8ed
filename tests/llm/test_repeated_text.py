"""Removal of repeated text against a search of all strings in plain Python."""

import hashlib
import random

import pytest

from ledgerlake.llm import repeated_text
from ledgerlake.llm.repeated_text import deduplicate_text, remove_repeats
from ledgerlake.sources.tables import read_table


def without_repeats(docs, length):
    """(key, kept bytes, removed spans) of each text."""
    seen, out = set(), []
    for key, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            if string in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(string)
        spans, at = [], 0
        while (at := gone.find(1, at)) >= 0:
            end = gone.find(0, at) if 0 in gone[at:] else len(gone)
            spans.append((at, end - at))
            at = end
        out.append((key, bytes(b for b, g in zip(data, gone) if not g), spans))
    return out


def removed(table, length):
    rows = remove_repeats(table, length, keep=["doc_id"]).collect()
    return sorted((r.doc_id, bytes(r.kept), [tuple(s) for s in r.removed]) for r in rows)


@pytest.mark.parametrize("length", [10, 100])
def test_passages_copies_and_periodic_texts(spark, length, monkeypatch):
    # Random text made up for the test; the small block makes long texts run over several pieces.
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 700)
    random.seed(length)
    made = lambda n: "".join(random.choice("abé ") for _ in range(n))
    passages = [made(length + random.randint(-9, 150)) for _ in range(5)]
    texts = [made(random.randint(0, 80)) + random.choice(passages) + made(50) + random.choice(passages) for _ in range(40)]
    texts += [None, "", "a" * 900, "ab" * 400, "a" * length, passages[0][:-1], texts[3], texts[3], made(5000) + passages[1] + texts[5]]
    docs = list(enumerate(texts))
    random.shuffle(docs)
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id int, text string, start int").repartition(5)
    assert removed(table, length) == without_repeats(docs, length)


def test_repeated_rows_and_columns(spark):
    # Texts made up for the test.
    text = "one two three four five"
    rows = [(1, text, "x"), (1, text, "x"), (1, "zero " + text, "y"), (2, text, None), (None, text, "z")]
    table = spark.createDataFrame(rows, "doc_id int, text string, kept string")
    result = remove_repeats(table, 12)
    assert result.columns == ["doc_id", "text", "kept", "removed"]
    lengths = sorted((str(r.doc_id), r.text[0], len(r.kept)) for r in result.collect())
    # Equal rows keep the same. A NULL key comes before all others.
    assert [n for key, _, n in lengths if key == "None"] == [len(text)]
    assert [n for key, first, n in lengths if (key, first) == ("1", "o")] == [0, 0]
    assert [n for key, first, n in lengths if (key, first) == ("1", "z")] == [5]
    assert remove_repeats(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_documents(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = [tuple(r) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    expected = []
    for key, kept, spans in without_repeats(docs, 100):
        gone = sum(n for _, n in spans)
        expected.append((key, len(kept) + gone, gone, len(spans), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, deduplicate_text(spark, tables).collect())) == expected
