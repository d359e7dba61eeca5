"""Quality rules: a line-level sequence model decides which documents are prose.

Every line of a document is content or boilerplate.  A linear-chain conditional
random field labels them from shape features, which hold for any language, and
a document stays if enough of its text is content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import crf
from reelhouse.llm.rows import in_small_batches
from reelhouse.llm.text_bytes import (
    NOT_SPACE,
    STARTS_CHARACTER,
    Texts,
    mix,
    rows_of,
    slices,
    sums_between,
    windows,
)


def _bytes(chars: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(chars.encode())] = True
    return flags


SYMBOLS = _bytes("#*$%&|<>")
MARKS = _bytes("!?")
UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPER | _bytes("abcdefghijklmnopqrstuvwxyz")
LETTERS[0x80:] = True
DIGITS = _bytes("0123456789")

#: Labelled documents that the line model is trained on, at most.
TRAINING_DOCUMENTS = 4000
#: Lines of a training sequence; longer documents give several sequences.
TRAINING_LINES = 64
CONTENT = 1

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Measured:
    """Word, line and repetition figures of a slice of texts."""

    def __init__(self, texts: Texts):
        starts, ends, first = texts.spans(NOT_SPACE)
        line_starts, line_ends, self.first_line = texts.lines()
        rows, line_rows = rows_of(first), rows_of(self.first_line)
        line_bounds = np.append(line_starts, len(texts.data))

        grams, begins = windows(texts.hashes(starts, ends), first, 3)
        gram_rows = rows_of(begins)
        grams = mix(grams + mix(gram_rows.astype(np.uint64)))
        order = np.argsort(grams)
        same = grams[order][1:] == grams[order][:-1]
        twice = np.zeros(len(grams), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at = np.flatnonzero(twice) + (first[:-1] - begins[:-1])[gram_rows[twice]]
        repeated = np.zeros(len(starts), dtype=bool)
        repeated[at] = repeated[at + 1] = repeated[at + 2] = True

        line_words = np.searchsorted(starts, line_bounds)
        self.words_in_line = np.diff(line_words)
        key = mix(texts.hashes(line_starts, line_ends) + mix(line_rows.astype(np.uint64)))
        earlier = np.ones(len(key), dtype=bool)
        earlier[np.unique(key, return_index=True)[1]] = False
        duplicate = earlier & (self.words_in_line > 0)

        data = texts.data
        def per_line(flags: np.ndarray) -> np.ndarray:
            return sums_between(flags[data], line_bounds).astype(float)

        self.chars_in_line = per_line(NOT_SPACE & STARTS_CHARACTER)
        chars, words = np.maximum(self.chars_in_line, 1), np.maximum(self.words_in_line, 1)
        symbols, marks = per_line(SYMBOLS) / words, per_line(MARKS) / words
        upper = per_line(UPPER) / np.maximum(per_line(LETTERS), 1)
        self.features = np.column_stack(
            [
                np.ones(len(chars)),
                self.words_in_line == 0,
                np.minimum(symbols, 3),
                symbols > 0.2,
                np.minimum(marks, 3),
                marks > 0.5,
                upper,
                upper > 0.6,
                per_line(DIGITS) / chars,
                np.minimum(chars / words, 30) / 10,
                np.log1p(self.words_in_line) / 5,
                duplicate,
                sums_between(repeated, line_words) / words,
            ]
        ).astype(float)
        self.counts = {
            "n_words": np.diff(first),
            "word_chars": texts.per_row((NOT_SPACE & STARTS_CHARACTER)[data]),
            "n_symbols": texts.per_row(SYMBOLS[data]),
            "n_dup_lines": sums_between(duplicate, self.first_line),
            "n_repeat_words": sums_between(repeated, first),
        }
        n, r = self.counts["n_words"], self.counts["n_repeat_words"]
        self.base_failed = (n < 50) | (100 * r > 50 * n)

    def content_share(self, model: crf.ChainModel | None) -> np.ndarray:
        """Share of each text's non-space characters that lie in content lines."""
        if model is None:
            return np.ones(len(self.first_line) - 1)
        content = model.decode(self.features, self.first_line) == CONTENT
        total = sums_between(self.chars_in_line, self.first_line)
        return sums_between(self.chars_in_line * content, self.first_line) / np.maximum(total, 1)


def train_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> crf.ChainModel | None:
    """Fit the line model on a bounded sample of documents with a ``quality`` of 0 or 1.

    Lines of good documents are content.  Poor documents also hold ordinary
    lines, so a first model, trained as if they held none, finds those and a
    second one is trained on the corrected lines.  Returns None if the labels do
    not hold both kinds; every line then counts as content.
    """
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = in_small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                m = Measured(Texts.of(part.column("text")))
                width = m.features.shape[1]
                flat = pa.array(m.features.ravel())
                bounds = pa.array((m.first_line * width).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality").cast(pa.int32()), pa.ListArray.from_arrays(bounds, flat)],
                    names=["doc_id", "quality", "features"],
                )

    table = sample.mapInArrow(run, "doc_id long, quality int, features array<double>").toArrow().sort_by("doc_id")
    quality = table.column("quality").to_numpy()
    if len(np.unique(quality)) < 2:
        return None
    width = Measured(Texts.of(pa.array([""]))).features.shape[1]
    lists = table.column("features").combine_chunks()
    features = lists.flatten().to_numpy().reshape(-1, width)
    counts = lists.value_lengths().to_numpy() // width
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.unique(np.concatenate([bounds, *[np.arange(a, b, TRAINING_LINES) for a, b in zip(bounds[:-1], bounds[1:])]]))
    good = np.repeat(quality, counts)
    model = crf.fit(features, good, first)
    corrected = np.where(good == 1, CONTENT, model.decode(features, first))
    return crf.fit(features, corrected, first)


def measure_quality(docs: DataFrame, model: crf.ChainModel | None, min_content: float = 0.5) -> DataFrame:
    """Quality figures and verdict of every document.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (under 50 words, or
    more than half of them in repeated three-word windows), ``content_share``
    and ``kept``.  A null or empty text has no words and fails.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                m = Measured(Texts.of(part.column("text")))
                share = m.content_share(model)
                kept = ~m.base_failed & (share >= min_content)
                columns = [part.column("doc_id"), *[pa.array(m.counts[c]) for c in _COUNTS]]
                columns += [pa.array(m.base_failed), pa.array(share), pa.array(kept)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *_COUNTS, "base_failed", "content_share", "kept"])

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, {counts}, base_failed boolean, content_share double, kept boolean"
    )


def keep_good_documents(docs: DataFrame, model: crf.ChainModel | None, min_content: float = 0.5) -> DataFrame:
    """The rows whose text passes the quality rules, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                m = Measured(Texts.of(part.column("text")))
                yield part.filter(pa.array(~m.base_failed & (m.content_share(model) >= min_content)))

    return in_small_batches(docs).mapInArrow(run, docs.schema)
