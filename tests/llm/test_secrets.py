"""Secret scanning; every secret, name and text here is made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.llm import secret_scan
from reelhouse.llm.secret_scan import find_secrets, train_secret_model
from reelhouse.llm.secret_training import labelled_lines
from reelhouse.llm.text_bytes import Texts

DOCS = "doc_id long, text string"
PATTERNS = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.I | re.A),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, 0),
    ("hex", r"[0-9a-f]+", 0, 24, 0),
]


@pytest.fixture(scope="module")
def model():
    return train_secret_model()


def _expected(text):
    found = []
    for i, (kind, pattern, group, least, flags) in enumerate(PATTERNS):
        found += [(m.start(), i, kind, m.end()) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_patterns_match_plain_regular_expressions(spark, model):
    rng = random.Random(13)
    parts = ["password", "API_Key", "apikey", "token", "paſſwd", "secret", " ", "=", ":", "'", '"', "\n", "é漢", "AKIA", "ABCDEF0123456789", "0123456789abcdef", "abcdef", "word", "=="]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [None, "", " ", "a" * 100_000, "token=" * 500, "é" * 50 + "token: abcdef", "AKIA" * 10]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "token=abcdefgh", "x"), (1, texts[1], "x")]
    docs = spark.createDataFrame(rows, f"{DOCS}, secrets string").repartition(3)
    got = find_secrets(docs, model).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r["doc_id"]] if r["doc_id"] is not None else "token=abcdefgh"
        assert [tuple(s) for s in r["secrets"] if s["kind"] != "model"] == _expected(text)
        for s in r["secrets"]:
            assert 0 <= s["start"] < s["end"] <= len(text)
    assert find_secrets(docs.limit(0), model).isEmpty()


def test_the_model_finds_other_forms_and_leaves_prose_alone(spark, model):
    secret = "q7Rt2LmX9vKd4WzB8nYc"
    with_secret = [f"Authorization: Bearer {secret}", f"git clone https://anna:{secret}@example.org/a.git", f"export ACCESS_KEY={secret}", "db_pwd = korbes2041!"]
    without = ["The password is sent to you by mail.", "See page 12 of volume 3, 1998-2004.", "call +1 (017) 555-7713 or write to anna@example.org", "id 123e4567-e89b-12d3-a456-426614174000"]
    docs = spark.createDataFrame(list(enumerate(with_secret + without)), DOCS)
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["secrets"]] for r in find_secrets(docs, model).collect()}
    for i, text in enumerate(with_secret):
        value = secret if secret in text else "korbes2041!"
        assert found[i] == [(text.index(value), text.index(value) + len(value))], text
    assert not any(found[i] for i in range(len(with_secret), len(found)))


def test_most_secrets_of_unseen_lines_are_found(model):
    lines = labelled_lines(2000, seed=77)
    texts = Texts.of(pa.array([text for text, _ in lines]))
    found = set(secret_scan._tagged(texts, model)[0].tolist())
    planted = {int(texts.bounds[i]) + a for i, (_, spans) in enumerate(lines) for a, _ in spans}
    assert len(found & planted) > 0.85 * len(planted) and len(found - planted) < 0.05 * len(found)


def test_lines_left_undecoded_hold_no_secret(model):
    texts = Texts.of(pa.array([text for text, _ in labelled_lines(1000, seed=5)]))
    features, _, _, first = secret_scan.token_features(texts)
    assert np.array_equal(secret_scan._decoded(features, first, model), model.decode(features, first))
