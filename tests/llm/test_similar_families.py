"""Large families of near copies: right groups without comparing every pair."""

import random

from ledgerlake.llm import similar_sets


def test_families_around_the_threshold(spark, monkeypatch):
    # Made-up copies of one text. Each leaves out, changes or adds a few words, so some
    # are similar to the original, some to other copies only and some to none.
    r = random.Random(5)
    base = [f"w{k}" for k in range(150)]
    texts = [base]
    for k in range(400):
        changed = list(base)
        for place in r.sample(range(0, 150, 5), r.randint(1, 9)):
            changed[place] = r.choice(["", f"{changed[place]}x", f"{changed[place]} more"])
        texts.append(" ".join(changed).split())
    sets = [{tuple(t[k : k + 4]) for k in range(len(t) - 3)} for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]

    compared, pairs = similar_sets._compared, []

    def counted(rows, *rest):
        pairs.append(rows.count())
        return compared(rows, *rest)

    monkeypatch.setattr(similar_sets, "_compared", counted)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in similar_sets.link_similar(docs, 4, 85).collect()}
    assert found == dict(enumerate(group))
    assert len(set(group)) > 20
    assert sum(pairs) < len(texts) * (len(texts) - 1) / 4, pairs
