"""Phrase mining against counting in plain Python; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from reelhouse.llm import phrases
from reelhouse.llm.phrases import mine_phrases

SCHEMA = "doc_id long, lang string, text string, phrase int"
LOWER = {c: c + 32 for c in range(65, 91)}


def _expected(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        found = []
        for p, a in common.items():
            if any(len(q) > len(p) and 2 * b >= a and p in (q[:2], q[1:]) for q, b in common.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _rows(n=400):
    rng = random.Random(12)
    words = ["New", "york", "new", "the", "of", "é", "漢字", "state", "a|b", "x\x00y", "ß"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " "]
    rows = [(rng.choice(["of", "bb", None, "und"]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 40)))) for _ in range(n)]
    return [*rows, ("of", None), ("of", ""), (None, " \n."), ("bb", "once " * 5000), *[("of", "salt and pepper")] * 12]


def test_phrases_match_plain_counting(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    for top, chunk in ((2000, phrases.CHUNK_WORDS), (7, 500)):
        monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)
        assert sorted(map(tuple, mine_phrases(docs, top=top).collect())) == _expected(rows, top)


def test_tables_without_frequent_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert mine_phrases(spark.createDataFrame([(1, "aa", None, 1), (2, None, "one two three", 1)], SCHEMA)).isEmpty()


def test_words_named_like_their_language_have_numbers_of_their_own(spark):
    docs = spark.createDataFrame([(1, "de", "de en", 1), (2, "en", "de en", 1)], SCHEMA)
    assert phrases.word_relation(docs).where("n is not null").select("word").distinct().count() == 4
