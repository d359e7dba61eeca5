"""Secrets in texts: fixed patterns, and a sequence model for what they don't cover.

Patterns find assignments to names such as ``password``, cloud access keys and long
hexadecimal strings.  A linear-chain conditional random field tags every token as
the begin of a secret, inside one or outside, from its shape, the words before it
and the kind of file, and so adds passwords and keys of other forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import crf
from reelhouse.llm.rows import in_small_batches
from reelhouse.llm.secret_training import labelled_lines
from reelhouse.llm.text_bytes import STARTS_CHARACTER, Texts, rows_of, slices, sums_between

#: Kinds of findings in the order of the output; the last is what the model adds.
KINDS = ["assign", "access", "hex", "model"]
ASSIGNED = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
MIN_ASSIGNED, MIN_ACCESS_KEY, MIN_HEX = 6, 20, 24

#: Last parts of names that announce a secret.
NAMES = "password passwd pwd pass passphrase secret token key apikey auth authorization bearer basic credential credentials".split()
OUTSIDE, BEGIN, INSIDE = 0, 1, 2


def _class(chars: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(chars.encode())] = True
    return flags


_DIGITS, _HEX = _class("0123456789"), _class("0123456789abcdef")
_UPPER, _LOWER = (_class("".join(map(chr, range(a, a + 26)))) for a in (65, 97))
_TOKEN = ~_class(" \t\n\v\f\r\"'`,;:=()<>[]{}|@")
_NAME_BREAK = _class("_-. \t\n\"'`,;:=()<>[]{}|@")
_ASSIGNS, _QUOTES = _class(":="), _class("\"'`")
_KIND_OF_BYTE = np.select([_DIGITS, _UPPER, _LOWER], [1, 2, 3], 0)


def _ends_with_name(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the last part of each token is one of :data:`NAMES`, in capitals or not."""
    texts = texts.lower()
    names = Texts.of(pa.array(NAMES))
    known = names.hashes(names.bounds[:-1], names.bounds[1:])
    breaks = np.flatnonzero(_NAME_BREAK[texts.data]) + 1
    last = np.concatenate([[0], breaks])[np.searchsorted(breaks, ends - 1, side="right")]
    return np.isin(texts.hashes(np.maximum(starts, last), ends), known)


def token_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features, starts and ends of all tokens, and the first token of each line."""
    starts, ends, first = texts.spans(_TOKEN)
    line_starts, _, _ = texts.lines()
    first_in_line = np.searchsorted(starts, np.append(line_starts, len(texts.data)))
    n, data = len(starts), texts.data
    if not n:
        return np.zeros((0, 26), np.float32), starts, ends, first_in_line

    def count(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(flags, out=total[1:])
        return total[b] - total[a]

    size = ends - starts
    digits, upper, lower, hexa, dashes = (count(x[data], starts, ends) for x in (_DIGITS, _UPPER, _LOWER, _HEX, _class("-")))
    kind = _KIND_OF_BYTE[data]
    changes = count(np.append(kind[1:] != kind[:-1], False), starts, ends - 1)
    foreign = count(data >= 0x80, starts, ends) > 0
    leads = np.zeros(n, dtype=bool)
    leads[first_in_line[:-1][np.diff(first_in_line) > 0]] = True
    before = np.where(leads, starts, np.concatenate([[0], ends[:-1]]))
    assigned = count(_ASSIGNS[data], before, starts) > 0
    quoted = count(_QUOTES[data], before, starts) > 0
    name = _ends_with_name(texts, starts, ends)
    announced = np.concatenate([[False], name[:-1]]) & ~leads
    earlier = np.concatenate([[False], announced[:-1]]) & ~leads
    at_sign = data[np.minimum(ends, len(data) - 1)] == ord("@")
    settings = np.repeat(sums_between(assigned, first) / np.maximum(np.diff(first), 1), np.diff(first))
    mixed = (digits > 0) & (upper + lower > 0)
    restless = changes / size
    random = mixed & (size >= 16) & (restless > 0.25) & ~foreign
    columns = [
        np.ones(n), np.log1p(size) / 4, size >= 6, size >= 16, size >= 30, digits / size, upper / size, digits == size,
        mixed, mixed & (upper > 0) & (lower > 0), restless, (hexa == size) & (size >= 16), foreign, random,
        announced & assigned, announced & assigned & (size >= 6) & mixed, announced, announced & mixed, earlier & mixed,
        name, assigned & mixed, quoted, assigned & at_sign, leads, settings, (size == 36) & (dashes == 4),
    ]
    features = np.empty((len(columns), n), dtype=np.float32)
    for row, column in zip(features, columns):
        row[:] = column
    return features.T, starts, ends, first_in_line


def train_secret_model() -> crf.ChainModel:
    """Fit the model to the labelled lines, each as a file of its own."""
    lines = labelled_lines()
    texts = Texts.of(pa.array([text for text, _ in lines]))
    features, starts, ends, first = token_features(texts)
    labels = np.full(len(starts), OUTSIDE)
    for row, (_, spans) in enumerate(lines):
        for a, b in spans:
            within = np.arange(*np.searchsorted(starts, texts.bounds[row] + [a, b]))
            labels[within] = INSIDE
            labels[within[:1]] = BEGIN
    return crf.fit(features, labels, first, kinds=3, rounds=200)


def _patterns(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Byte ranges that each fixed pattern finds."""
    assigned, access = [], []
    for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
        text = texts.data[a:b].tobytes()
        assigned += [(a + m.start(), a + m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        access += [(a + m.start(), a + m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= MIN_ACCESS_KEY]
    starts, ends, _ = texts.spans(_HEX)
    long = ends - starts >= MIN_HEX
    return [*(tuple(np.array(x, dtype=np.int64).reshape(-1, 2).T) for x in (assigned, access)), (starts[long], ends[long])]


def _decoded(features: np.ndarray, first: np.ndarray, model: crf.ChainModel) -> np.ndarray:
    """The most probable labels of all lines.

    A line is decoded only if one of its tokens could pay for being tagged.  A run
    of tagged tokens has at most two changes of label for each token, so in other
    lines no run can beat the path that tags nothing.
    """
    scores = features @ model.weights.astype(np.float32)
    gain = 2 * max(0, model.transitions.max() - model.transitions[OUTSIDE, OUTSIDE])
    possible = np.maximum(scores[:, BEGIN], scores[:, INSIDE]) - scores[:, OUTSIDE] + gain > -1e-3
    sizes, lines = np.diff(first), sums_between(possible, first) > 0
    chosen = np.repeat(lines, sizes)
    labels = np.full(len(scores), OUTSIDE, dtype=np.int8)
    labels[chosen] = model.decode(features[chosen], np.concatenate([[0], np.cumsum(sizes[lines])]))
    return labels


def _tagged(texts: Texts, model: crf.ChainModel) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the secrets that the model tags; one ends before the next begins or its line ends."""
    features, starts, ends, first = token_features(texts)
    labels = _decoded(features, first, model)
    begins = labels == BEGIN
    leads = np.zeros(len(labels) + 1, dtype=bool)
    leads[first] = True
    begins |= (labels == INSIDE) & (leads[:-1] | (np.concatenate([[OUTSIDE], labels[:-1]]) == OUTSIDE))
    secret = np.flatnonzero(labels != OUTSIDE)
    opening = np.flatnonzero(begins[secret])
    closing = np.append(opening[1:], len(secret))[: len(opening)] - 1
    return starts[secret[opening]], ends[secret[closing]]


def find_secrets(docs: DataFrame, model: crf.ChainModel | None = None) -> DataFrame:
    """The secrets in every text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id`` and ``secrets``, an
    array of ``kind`` (one of :data:`KINDS`), ``start`` and ``end`` in characters, the
    end exclusive, by start and kind.  An ``assign`` finding covers name and value.
    Findings of the model that touch one of a pattern are left out.  Null and empty
    texts have none.
    """
    model = model or train_secret_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts.of(part.column("text"))
                found = _patterns(texts)
                covered = np.zeros(len(texts.data) + 1, dtype=np.int32)
                for starts, ends in found:
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, ends, -1)
                inside = np.concatenate([[0], np.cumsum(np.cumsum(covered) > 0)])
                starts, ends = _tagged(texts, model)
                free = inside[ends] == inside[starts]
                found.append((starts[free], ends[free]))
                kind = np.repeat(np.arange(len(KINDS)), [len(s) for s, _ in found])
                starts, ends = (np.concatenate([x[i] for x in found]) for i in (0, 1))
                order = np.lexsort((kind, starts))
                kind, starts, ends = kind[order], starts[order], ends[order]
                first = np.searchsorted(starts, texts.bounds)
                points = np.concatenate([[0], np.cumsum(STARTS_CHARACTER[texts.data])])
                base = points[texts.bounds[:-1]][rows_of(first)]
                fields = [pa.array(KINDS).take(pa.array(kind)), pa.array(points[starts] - base), pa.array(points[ends] - base)]
                lists = pa.ListArray.from_arrays(first.astype(np.int32), pa.StructArray.from_arrays(fields, ["kind", "start", "end"]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "secrets"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    )
