"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts of up to two bytes, with counts from
all of its training texts.  A text's code length under a tree is what an
arithmetic coder with these frozen counts would need; an unseen byte costs an
escape to the next shorter context.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.rows import in_small_batches
from reelhouse.llm.text_bytes import Texts, slices, sums_between

#: Code lengths are kept as whole numbers of this part of a bit, so that their sums are exact.
PARTS_OF_BIT = 1000
UNKNOWN = "und"


def _contexts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The two bytes before each byte, nearest first; a text begins as if after line breaks."""
    near, far = np.roll(texts.data, 1), np.roll(texts.data, 2)
    filled = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    near[filled] = far[filled] = 10
    second = texts.bounds[:-1][np.diff(texts.bounds) > 1] + 1
    far[second] = 10
    return near, far


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three-byte sequences by language, one row for each in a task."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            langs = np.array(part.column("lang").to_pylist())
            for lang in np.unique(langs).tolist():
                texts = Texts.of(part.column("text").filter(pa.array(langs == lang)))
                near, far = _contexts(texts)
                grams = (far.astype(np.int32) << 16) | (near.astype(np.int32) << 8) | texts.data
                grams, counts = np.unique(grams, return_counts=True)
                if lang in totals:
                    both = np.concatenate([totals[lang][0], grams])
                    grams, place = np.unique(both, return_inverse=True)
                    counts = np.bincount(place, np.concatenate([totals[lang][1], counts])).astype(np.int64)
                totals[lang] = grams, counts
    for lang, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int32()), pa.array(counts, pa.int64())],
            names=["lang", "gram", "n"],
        )


@dataclass
class LanguageModel:
    """Code lengths of a byte after two others, for each language and byte class."""

    languages: list[str]
    classes: np.ndarray
    costs: np.ndarray

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Bits that each text takes under each language."""
        size = int(self.classes.max()) + 1
        near, far = _contexts(texts)
        code = (self.classes[far] * size + self.classes[near]) * size + self.classes[texts.data]
        return np.stack([sums_between(c[code], texts.bounds) for c in self.costs], axis=1) / PARTS_OF_BIT


def _costs(counts: np.ndarray) -> np.ndarray:
    """Code lengths for a cube of counts by far byte, near byte and byte.

    A context with N occurrences and u different bytes gives a seen byte
    n / (N + u) and its escape u / (N + u).  Below the empty context all 256
    bytes are equally likely.
    """
    cost = np.full(counts.shape[-1], 8.0)
    for table in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total, kinds = table.sum(axis=-1, keepdims=True), (table > 0).sum(axis=-1, keepdims=True)
        escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0)
        seen = np.log2(np.maximum(total + kinds, 1)) - np.log2(np.maximum(table, 1))
        cost = np.where(table > 0, seen, escape + cost)
    return cost


def train_language_model(docs: DataFrame) -> LanguageModel | None:
    """Count all texts of ``docs`` by ``lang``; rows without one are left out.

    What reaches the driver is a count for each language and three-byte sequence
    in use, which the languages bound, not the corpus.  None without any text.
    """
    counts = (
        in_small_batches(docs).where("lang is not null and text <> ''")
        .select("lang", "text")
        .mapInArrow(_count, "lang string, gram int, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if not counts.num_rows:
        return None
    languages, lang = np.unique(counts.column("lang").to_pylist(), return_inverse=True)
    gram, n = counts.column("gram").to_numpy(), counts.column("n").to_numpy()
    # Class 0 is for bytes that no training text holds.
    used = np.unique(np.concatenate([gram & 255, (gram >> 8) & 255, gram >> 16]))
    classes = np.zeros(256, dtype=np.int32)
    classes[used] = np.arange(1, len(used) + 1)
    costs = []
    for i in range(len(languages)):
        own = lang == i
        cube = np.zeros((len(used) + 1,) * 3)
        cube[classes[gram[own] >> 16], classes[(gram[own] >> 8) & 255], classes[gram[own] & 255]] = n[own]
        costs.append(np.rint(_costs(cube) * PARTS_OF_BIT).astype(np.int32).ravel())
    return LanguageModel(languages.tolist(), classes, np.stack(costs))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, the most likely language and its probability, from the text alone.

    Texts that are null or have no letter get ``und`` with a score of 0, and so
    do all texts without a model.  With equal code lengths the first language in
    alphabetical order wins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                known = part.column("has_letter").to_numpy(zero_copy_only=False)
                langs, scores = np.full(len(known), UNKNOWN, dtype=object), np.zeros(len(known))
                if model is not None:
                    bits = model.code_lengths(Texts.of(part.column("text")))
                    best = bits.argmin(axis=1)
                    chance = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                    langs = np.where(known, np.array(model.languages, dtype=object)[best], UNKNOWN)
                    scores = np.where(known, chance, 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                    names=["doc_id", "lang_pred", "score"],
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text", has_letter.alias("has_letter")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
