"""A line index that follows added and removed documents gives the texts of a full run."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from reelhouse.llm import line_dedup
from reelhouse.llm.line_dedup import change_index, drop_shared_lines, index_lines

SCHEMA = "doc_id long, text string"


def _expected(docs, min_docs=5):
    """Plain Python version: the kept text of each document."""
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            key = line.strip(" \t\n\r\x0b\x0c").lower()
            if len(key) >= 40:
                holders[key].add(doc)

    def stays(doc, line):
        found = holders.get(line.strip(" \t\n\r\x0b\x0c").lower(), ())
        return len(found) < min_docs or doc == max(found)

    return {doc: "\n".join(x for x in (text or "").split("\n") if stays(doc, x)) for doc, text in docs}


@pytest.mark.parametrize("in_shards", [False, True])
def test_texts_follow_documents_that_come_and_go(spark, monkeypatch, in_shards):
    if in_shards:
        monkeypatch.setattr(line_dedup, "SHARD_KEYS", 5)
        monkeypatch.setattr(line_dedup, "FILTERED_KEYS", 0)
        monkeypatch.setattr(line_dedup, "GROUP_REFERENCES", 20)
    rng = random.Random(7)
    lines = [f"Line {i} of the text that these made-up documents share" for i in range(60)] + ["short", "", "  "]
    docs = [(d, "\n".join(rng.choice(["", "  "]) + lines[int(63 * rng.random() ** 2)] for _ in range(rng.randint(0, 9)))) for d in range(120)]
    docs += [(500, None), (501, ""), *[(d, lines[0].upper()) for d in range(600, 650)]]
    first, late = docs[::2] + docs[-20:], docs[1::2]
    late = [d for d in late if d not in first]
    gone = [d for d in first if d[0] % 3 == 0]
    changed = [(d, text + "\n" + lines[1]) for d, text in first if text and d % 3 == 1]
    first = sorted(dict(first).items(), key=lambda d: d[0])

    def kept(docs, index):
        return {r["doc_id"]: r["text"] or "" for r in drop_shared_lines(spark.createDataFrame(docs, SCHEMA), index=index).collect()}

    index = index_lines(spark.createDataFrame(first, SCHEMA))
    assert kept(first, index) == _expected(first)
    index = change_index(index, added=spark.createDataFrame(late, SCHEMA))
    both = first + late
    assert kept(both, index) == _expected(both) != dict(both)
    out = spark.createDataFrame([d[:1] for d in gone + changed], "doc_id long")
    index = change_index(index, removed=out, added=spark.createDataFrame(changed, SCHEMA))
    rest = list({**{d: t for d, t in both if d not in dict(gone)}, **{d: t for d, t in changed if d not in dict(gone)}}.items())
    assert kept(rest, index) == _expected(rest)
    index = change_index(index, removed=spark.createDataFrame([d[:1] for d in rest], "doc_id long"))
    assert index.references.isEmpty() and index.frequent.isEmpty()
    index = change_index(index, added=spark.createDataFrame(first, SCHEMA))
    assert kept(first, index) == _expected(first)
