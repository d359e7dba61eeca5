"""Alignment of two tokenizers against a loop over byte offsets; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelhouse.llm import alignment
from reelhouse.llm.alignment import align_tokens, byte_level_tokens, piece_tokens, rate_links, token_groups

DOCS = "doc_id long, text string"
RNG = random.Random(11)
ODD = [
    None, "", " ", "  a", "a ", "a  b", "a\n b", "line\r\nline", "tab\tx y  z", "</s> <s> <|endoftext|>", "<0x41>",
    "漢字 かな 😀😀 é é", "ends with ▁ mark", "a\x00b", "x" * 3000, " " * 3000 + "b", "ab" * 2000, "0123456789" * 300,
]


def _texts():
    letters = "abcdeé漢 \n.ü1"
    return ODD + ["".join(RNG.choices(letters + " " * 4, k=RNG.randint(1, 60))) for _ in range(80)]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return a, b, byte_level_tokens(a), piece_tokens(b)


def _expected(text, tokenizers):
    """Groups of one text, from the offsets where tokens of both kinds end."""
    a, b, a_bytes, b_bytes = tokenizers
    if not text:
        return []
    whole = f" {text}"
    ids = [a.encode(whole, add_special_tokens=False).ids, b.encode(text)]
    tokens = [[a_bytes[i] for i in ids[0]], [b_bytes[i] for i in ids[1]]]
    if any(b"".join(t) != whole.encode() for t in tokens):
        return []
    ends = [np.cumsum([len(x) for x in t]).tolist() for t in tokens]
    groups, at = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        new = [ends[k].index(cut) + 1 for k in (0, 1)]
        groups.append([ids[k][at[k] : new[k]] for k in (0, 1)])
        at = new
    return groups


@pytest.mark.parametrize("block", [4_000_000, 50])
def test_alignment_matches_a_loop(spark, tokenizers, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block)
    texts = _texts()
    groups = [_expected(t, tokenizers) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    documents = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"{DOCS}, pairs string").repartition(3)
    got = {r["doc_id"]: r for r in rate_links(align_tokens(docs)).collect()}
    assert len(got) == len(texts)
    for i, (g, found) in enumerate(zip(groups, links)):
        r = got[i]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in g)
        assert (r["groups"], r["n_groups"]) == (written, len(g)), texts[i]
        assert (r["n_a"], r["n_b"]) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g))
        assert r["n_links"] == sum(found.values())
        assert r["n_best"] == sum(n for (a, b), n in found.items() if documents[a, b] == most[a])
        assert r["count_sum"] == sum(n * documents[pair] for pair, n in found.items())


def test_pointers_lead_through_long_groups():
    # Tokens of 7 and of 5 bytes end together every 35 bytes.
    a, b = (np.arange(size, 35_001, size) for size in (7, 5))
    groups = token_groups(a, b)
    assert groups[0].tolist() == [i // 5 for i in range(5000)] and groups[1].tolist() == [i // 7 for i in range(7000)]


def test_empty_tables_and_repeated_rows(spark):
    assert rate_links(align_tokens(spark.createDataFrame([], DOCS))).isEmpty()
    got = rate_links(align_tokens(spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (2, None)], DOCS))).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in got) == [(0, 1, 3), (1, 2, 5), (1, 2, 5), (2, 0, 0)]
