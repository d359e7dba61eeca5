"""Toxicity scores from gradient-boosted trees over dense text features.

The lexicon is learned first: words, and beginnings of words, that labelled toxic
texts hold far more often than others.  Trees then weigh its density, the
nearness of second-person words, capitals, punctuation and obfuscated spelling,
and an isotonic curve turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.rows import in_small_batches
from reelhouse.llm.text_bytes import ALPHANUMERIC, NOT_SPACE, Texts, mix, rows_of, slices, sums_between
from reelhouse.operators.graph import stored

#: Labelled documents that the model is trained on, at most.
TRAINING_DOCUMENTS = 20_000
#: Toxic training texts that a lexicon entry needs, and how much likelier than others they must hold it.
MIN_TOXIC_TEXTS, MIN_RATIO = 4, 12.0
#: Bytes of the word beginnings that are counted besides whole words.
STEMS = (4, 5, 6)
NEAR_WORDS = 5

SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted vos"

_UPPER = np.zeros(256, dtype=bool)
_UPPER[0x41:0x5B] = True
_ASCII_LETTER = _UPPER.copy()
_ASCII_LETTER[0x61:0x7B] = True
_MARK = NOT_SPACE & ~ALPHANUMERIC
_MARK[:0x21] = False


def _entries(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its beginnings (0 where it has none), and each text's first word."""
    starts, ends, first = texts.spans(ALPHANUMERIC)
    columns = [texts.hashes(starts, ends)]
    for size in STEMS:
        long = ends - starts > size
        stem = texts.hashes(starts, np.where(long, starts + size, starts)) + np.uint64(size)
        columns.append(np.where(long, mix(stem), np.uint64(0)))
    return np.stack(columns, axis=1), first


@dataclass
class Lexicon:
    """Entries by hash, with the numbers of toxic and other training texts that hold them."""

    hashes: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    n_toxic: int
    n_clean: int

    def weights(self, entries: np.ndarray, own_label: np.ndarray) -> np.ndarray:
        """How much likelier a toxic text holds each word, as a logarithm; 0 outside the lexicon.

        ``own_label`` is 1 or 0 for words of a training text and -1 for others.  A
        training text's own share is taken out, so that it is seen like a new one.
        """
        if not len(self.hashes):
            return np.zeros(len(entries))
        at = np.minimum(np.searchsorted(self.hashes, entries), len(self.hashes) - 1)
        found = self.hashes[at] == entries
        toxic = self.toxic[at] - (own_label == 1)[:, None]
        clean = self.clean[at] - (own_label == 0)[:, None]
        ratio = (toxic / max(self.n_toxic, 1)) / ((clean + 0.5) / max(self.n_clean, 1))
        strong = found & (toxic >= MIN_TOXIC_TEXTS - 1) & (ratio >= MIN_RATIO)
        return np.where(strong, np.log(np.maximum(ratio, 1)), 0).max(axis=1)


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            entries, first = _entries(Texts.of(part.column("text")).lower())
            rows = np.repeat(rows_of(first), entries.shape[1])
            pairs = np.unique(np.stack([entries.ravel(), rows.astype(np.uint64)]), axis=1)
            toxic = part.column("toxic").to_numpy()[pairs[1].astype(np.int64)]
            keys, place = np.unique(pairs[0], return_inverse=True)
            counts = [np.bincount(place, toxic == label, len(keys)).astype(np.int64) for label in (1, 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), *map(pa.array, counts)], names=["entry", "toxic", "clean"]
            )


def _learn_lexicon(sample: DataFrame) -> Lexicon:
    n_toxic, n_clean = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    ratio = (F.col("toxic") / max(n_toxic, 1)) / ((F.col("clean") + 0.5) / max(n_clean, 1))
    table = (
        sample.select("text", "toxic")
        .mapInArrow(_count_entries, "entry long, toxic long, clean long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("entry") != 0) & (F.col("toxic") >= MIN_TOXIC_TEXTS) & (ratio >= MIN_RATIO))
        .toArrow()
    )
    hashes = table.column("entry").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    counts = (table.column(c).to_numpy()[order] for c in ("toxic", "clean"))
    return Lexicon(hashes[order], *counts, n_toxic, n_clean)


def _features(lexicon: Lexicon, labelled: bool):
    """Feature vectors by document; training texts carry their label along."""
    you = Texts.of(pa.array(SECOND_PERSON.split()))
    second_person = np.sort(you.hashes(you.bounds[:-1], you.bounds[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts.of(part.column("text"))
                entries, first = _entries(texts.lower())
                label = part.column("toxic").to_numpy() if labelled else np.full(len(texts), -1)
                weight = lexicon.weights(entries, label[rows_of(first)])
                words = np.maximum(np.diff(first), 1)
                hits = np.flatnonzero(weight)
                per_text = np.bincount(rows_of(first)[hits], minlength=len(texts))
                direct = np.concatenate([[0], np.cumsum(np.isin(entries[:, 0], second_person))])
                low = np.maximum(hits - NEAR_WORDS, first[:-1][rows_of(first)[hits]])
                high = np.minimum(hits + NEAR_WORDS + 1, first[1:][rows_of(first)[hits]])
                near = np.bincount(rows_of(first)[hits], direct[high] > direct[low], len(texts))
                strongest = np.zeros(len(texts))
                np.maximum.at(strongest, rows_of(first)[hits], weight[hits])
                # Spellings such as "w0rd" or "w*rd": a mark or digit with letters on both sides.
                letter, inner = ALPHANUMERIC & ~_digits(), _MARK | _digits()
                data = texts.data
                between = np.zeros(len(data), dtype=bool)
                between[1:-1] = inner[data[1:-1]] & letter[data[:-2]] & letter[data[2:]]
                size = np.maximum(np.diff(texts.bounds), 1)
                columns = [
                    100 * per_text / words,
                    np.log1p(per_text),
                    strongest,
                    near / np.maximum(per_text, 1),
                    texts.per_row(_UPPER[data]) / np.maximum(texts.per_row(_ASCII_LETTER[data]), 1),
                    texts.per_row(_MARK[data]) / size,
                    texts.per_row(data == ord("!")) / words,
                    texts.per_row(between) / words,
                    np.log1p(np.diff(first)),
                ]
                flat = np.column_stack(columns).astype(float)
                bounds = np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32)
                lists = pa.ListArray.from_arrays(bounds, flat.ravel())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(label.astype(float)), lists], names=["doc_id", "toxic", "features"]
                )

    return run


def _digits() -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[0x30:0x3A] = True
    return flags


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel | None:
    """Learn from a bounded sample of the documents with a ``toxic`` label of 0 or 1.

    A quarter of the sample is held back from the trees and fits the calibration.
    Returns None if either part lacks one of the labels.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = stored(
        in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample"
    )
    lexicon = _learn_lexicon(sample)
    vectors = sample.select("doc_id", "text", "toxic").mapInArrow(
        _features(lexicon, True), "doc_id long, toxic double, features array<double>"
    )
    vectors = stored(vectors.coalesce(4), "toxicity-features").withColumn("features", array_to_vector("features"))
    calibrating = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0
    fitting, held_back = vectors.where(~calibrating), vectors.where(calibrating)
    if min(x.select("toxic").distinct().count() for x in (fitting, held_back)) < 2:
        return None
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(fitting)
    curve = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(_raw(trees, held_back))
    return ToxicityModel(lexicon, trees, curve)


def _raw(trees: GBTClassificationModel, vectors: DataFrame) -> DataFrame:
    return trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "rawPrediction", "probability")


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and the probability that each whole text is toxic.

    Null and empty texts are scored like any text without words.  Without a
    model every score is 0.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    vectors = docs.mapInArrow(_features(model.lexicon, False), "doc_id long, toxic double, features array<double>")
    scored = model.calibration.transform(_raw(model.trees, vectors.select("doc_id", array_to_vector("features").alias("features"))))
    return scored.select("doc_id", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("score"))
