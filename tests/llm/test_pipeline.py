"""The corpus pipeline from start to end on odd rows; all texts are made up for the tests."""

from __future__ import annotations

import base64
import random
from collections import defaultdict

import corpus_pipeline
from reelhouse.llm import packing

SCHEMA = "doc_id long, text string, kept boolean, batch string, n_chars int"


def _prose(rng, lines=6):
    words = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9))) for _ in range(400)]
    return "\n".join(" ".join(rng.choices(words, k=15)).capitalize() + "." for _ in range(lines))


def test_every_dropped_row_has_its_reason(spark, tmp_path):
    rng = random.Random(3)
    good = [_prose(rng) for _ in range(8)]
    passage = " ".join(_prose(rng, 1).split()[:12])
    shared = "This line stands at the end of very many of these texts."
    rows = [
        (1, good[0]), (2, good[1]),
        (3, good[2]), (3, good[3]),  # one id, two texts
        (None, good[4]), (None, good[5]),
        (4, good[0]), (5, good[1] + " More."),  # an exact and a near copy
        (6, None), (7, ""), (8, " \n\t"), (9, "too short to keep"), (10, "again and again " * 40),
        (11, f"{good[6]}\n{passage}"),
        *[(20 + i, f"{_prose(rng)}\n{shared}") for i in range(5)],
    ]
    source = str(tmp_path)
    spark.createDataFrame([(i, t, True, "x", 0) for i, t in rows], SCHEMA).write.parquet(f"{source}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{source}/labels.parquet")
    spark.createDataFrame([("a", passage), (None, None)], "item_id string, text string").write.parquet(f"{source}/benchmark.parquet")

    with open(packing.default_vocabulary(), "rb") as lines:
        words = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    texts = defaultdict(list)
    for r in corpus_pipeline.run(spark, source).collect():
        texts[r["doc_id"]].append(b"".join(words[t] for t in r["tokens"]).decode())
    expected = {3: sorted(good[2:4]), None: sorted(good[4:6])}
    for i, text in rows[-5:]:
        expected[i] = [text if i == 24 else text.removesuffix(f"\n{shared}")]
    assert {i: sorted(texts.pop(i)) for i in expected} == expected
    assert [t.rstrip() for t in texts.pop(11)] == [good[6]]
    # One document of each pair of copies is left, and nothing else.
    assert len(texts) == 2 and len(texts.keys() & {1, 4}) == 1 and len(texts.keys() & {2, 5}) == 1


def test_an_empty_corpus_gives_no_batches(spark, tmp_path):
    source = str(tmp_path)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{source}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{source}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{source}/benchmark.parquet")
    assert corpus_pipeline.run(spark, source).isEmpty()
