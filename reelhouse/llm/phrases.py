"""Frequent phrases of a corpus and how strongly their words belong together.

Set-oriented mining: the words of all texts are stored once as a relation in the
order of their pieces and positions.  Phrases of one more word come from joining
neighbouring positions; they are counted by group, and only the frequent groups
are extended further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.rows import in_small_batches
from reelhouse.llm.text_bytes import Texts, mix, rows_of, slices
from reelhouse.operators.graph import stored

#: Words whose vocabulary is put together before it is stored.
CHUNK_WORDS = 500_000
#: Slices of text that make up one stored row of words, within which phrases are counted before anything is shuffled.
ROW_SLICES = 1
#: Bits of the table that tells tasks which phrases are frequent, in segments that are built apart.
FILTER_BITS, SEGMENTS = 1 << 27, 256
#: Ways to number words that are tried before giving up.
SEEDS = 4

_INSIDE = np.ones(256, dtype=bool)
_INSIDE[list(b" \t.,;:!?\n\x0b\x0c\r")] = False
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts at these byte ranges."""
    first = np.concatenate([[0], np.cumsum(ends - starts)])
    body = data[np.arange(first[-1]) + np.repeat(starts - first[:-1], ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(first.astype(np.int32)), pa.py_buffer(body))


class _Chunk:
    """Words of many texts: their numbers in text order, with a 0 after each piece, and the vocabulary."""

    def __init__(self) -> None:
        self.words: list[np.ndarray] = []
        self.numbers: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.texts: list[pa.Array] = []
        self.langs: list[pa.Array] = []
        self.size = 0

    def add(self, part: pa.RecordBatch, seed: int) -> None:
        texts = Texts.of(part.column("text")).lower()
        langs = np.array(part.column("lang").to_pylist(), dtype=object)
        starts, ends, first = texts.spans(_INSIDE)
        if not len(starts):
            return
        names, lang = np.unique(langs.astype(str), return_inverse=True)
        salt = np.concatenate([Texts.of(pa.array([n])).hashes(np.array([0]), np.array([len(n.encode())])) for n in names])
        rows = rows_of(first)
        words = np.maximum(mix(texts.hashes(starts, ends, seed) + mix(salt)[lang[rows]]), 1)
        numbers, at, times = np.unique(words, return_index=True, return_counts=True)
        self.numbers.append(numbers)
        self.times.append(times)
        self.texts.append(_cut(texts.data, starts[at], ends[at]))
        self.langs.append(pa.array(names.tolist(), pa.string()).take(pa.array(lang[rows[at]])))
        # A new text or an ending mark since the word before begins a new piece.
        marks = np.concatenate([[0], np.cumsum(_ENDS_PIECE[texts.data])])[starts]
        breaks = np.flatnonzero((np.diff(marks) > 0) | (np.diff(rows) > 0)) + 1
        self.words.append(np.append(np.insert(words, breaks, 0), np.uint64(0)))
        self.size += len(words)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The vocabulary with counts, and rows that hold all words."""
        if not self.size:
            return
        numbers, at, inverse = np.unique(np.concatenate(self.numbers), return_index=True, return_inverse=True)
        times = np.bincount(inverse, weights=np.concatenate(self.times)).astype(np.int64)
        texts, langs = (pa.concat_arrays(x).take(pa.array(at)) for x in (self.texts, self.langs))
        words = [np.concatenate(self.words[i : i + ROW_SLICES]).tobytes() for i in range(0, len(self.words), ROW_SLICES)]
        none = [None] * len(words)
        yield _batch(numbers.view(np.int64), langs, texts, times, pa.nulls(len(numbers), pa.binary()))
        yield _batch(np.zeros(len(words), np.int64), none, none, none, pa.array(words, pa.binary()))


def _batch(word, lang, text, times, words) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    arrays = [x if isinstance(x, pa.Array) else pa.array(x, k) for x, k in zip((word, lang, text, times, words), kinds)]
    return pa.RecordBatch.from_arrays(arrays, names=["word", "lang", "text", "n", "words"])


def word_relation(docs: DataFrame, seed: int = 0) -> DataFrame:
    """All words of ``docs`` (``lang`` and ``text``) as numbers, and what the numbers stand for.

    Rows with ``words`` hold words in text order, as 64-bit numbers with a 0 after
    each piece.  The other rows say that ``word`` is ``text`` in ``lang`` and occurs
    ``n`` times; a word may have several such rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = _Chunk()
        for batch in batches:
            for part in slices(batch, "text"):
                chunk.add(part, seed)
                if chunk.size >= CHUNK_WORDS:
                    yield from chunk.rows()
                    chunk = _Chunk()
        yield from chunk.rows()

    docs = in_small_batches(docs).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return docs.mapInArrow(run, "word long, lang string, text string, n long, words binary")


def _number(words: list[np.ndarray]) -> np.ndarray:
    """One number for each phrase, from the numbers of its words."""
    out = np.zeros(len(words[0]), dtype=np.uint64)
    for word in words:
        out = mix(out * np.uint64(3) + word)
    return out


def _frequent_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """A table of bits in which every phrase of ``phrases`` is marked, and few others are.

    It has the same size for any number of phrases.
    """
    columns = [f"w{i}" for i in range(length)]
    bits = FILTER_BITS // SEGMENTS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = _number([batch.column(c).to_numpy().view(np.uint64) for c in columns]) % np.uint64(FILTER_BITS)
            segment, bit = np.divmod(number.astype(np.int64), bits)
            yield pa.RecordBatch.from_arrays([pa.array(segment), pa.array(bit)], names=["segment", "bit"])

    def build(table: pa.Table) -> pa.Table:
        marked = np.zeros(bits, dtype=bool)
        marked[table.column("bit").to_numpy()] = True
        return pa.table({"segment": table.column("segment").slice(0, 1), "bits": [np.packbits(marked).tobytes()]})

    placed = phrases.select(columns).mapInArrow(place, "segment long, bit long")
    built = placed.groupBy("segment").applyInArrow(build, "segment long, bits binary").toArrow()
    out = np.zeros((SEGMENTS, bits // 8), dtype=np.uint8)
    for segment, packed in zip(built.column("segment").to_pylist(), built.column("bits")):
        out[segment] = np.frombuffer(packed.as_buffer(), dtype=np.uint8)
    return out.ravel()


def _extend(relation: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Phrases of ``length`` words whose first and last words but one make frequent phrases, counted by chunk."""
    marked = _frequent_filter(shorter, length - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("words"):
                words = np.frombuffer(row.as_buffer(), dtype=np.uint64)
                n = len(words) - length + 1
                if n < 1:
                    continue
                number = _number([words[i : i + n + 1] for i in range(length - 1)]) % np.uint64(FILTER_BITS)
                frequent = (marked[number >> np.uint64(3)] >> (7 - (number & np.uint64(7))).astype(np.uint8)) & 1 == 1
                live = frequent[:-1] & frequent[1:]
                for i in range(length):
                    live &= words[i : i + n] != 0
                at = np.flatnonzero(live)
                # Dense numbers within the chunk, so that a phrase and one more word always fit into 64 bits.
                dense = np.unique(words, return_inverse=True)[1]
                group = dense[at]
                for i in range(1, length):
                    _, first, group, times = np.unique(
                        group * len(words) + dense[at + i], return_index=True, return_inverse=True, return_counts=True
                    )
                found = [pa.array(words[at[first] + i].view(np.int64)) for i in range(length)]
                yield pa.RecordBatch.from_arrays([*found, pa.array(times)], names=[*columns, "n"])

    columns = [f"w{i}" for i in range(length)]
    found = relation.where("words is not null").select("words")
    return found.mapInArrow(run, ", ".join(f"{c} long" for c in [*columns, "n"]))


def _vocabulary(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored relation of all words, and each different word with its count.

    Should two words have the same number, all are numbered anew.
    """
    for seed in range(SEEDS):
        relation = stored(word_relation(docs, seed), "words")
        words = relation.where("n is not null").groupBy("word").agg(
            F.min("lang").alias("lang"), F.min("text").alias("text"), F.sum("n").alias("n"),
            ((F.min("text") != F.max("text")) | (F.min("lang") != F.max("lang"))).alias("mixed"),
        )
        words = stored(words, "vocabulary")
        if words.where("mixed").isEmpty():
            return relation, words.drop("mixed")
    raise RuntimeError("different words have equal numbers")


def mine_phrases(
    docs: DataFrame, *, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The phrases of each language whose words stand together most, compared with how common its parts are.

    ``docs`` needs ``lang`` (null counts as ``und``) and ``text``; other columns
    are ignored and null texts are empty.  Texts, with A-Z in lower case, are cut
    into pieces at line breaks and ``.,;:!?``, and these into words at spaces and
    tabs.  A phrase of 2 to ``max_words`` words that occurs ``a >= min_count`` times
    is rated by the cut that speaks most against it:
    ``floor(1000000 * a * a / (l * r))``, with the counts ``l`` and ``r`` of its two
    parts.  Phrases within a longer one that has at least ``covered_percent`` of
    their count are left out.

    Returns the first ``top`` phrases of each language by falling score and count
    and rising text: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``.  Without frequent phrases there is no row.
    """
    relation, vocabulary = _vocabulary(docs)
    levels = [vocabulary.where(F.col("n") >= min_count).select(F.col("word").alias("w0"), "n")]
    for length in range(2, max_words + 1):
        found = _extend(relation, levels[-1], length)
        columns = [f"w{i}" for i in range(length)]
        levels.append(stored(found.groupBy(*columns).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrases"))
    counts = levels[0].select(F.array("w0").alias("phrase"), "n")
    for length, level in enumerate(levels[1:], 2):
        counts = counts.union(level.select(F.array(*[f"w{i}" for i in range(length)]), "n"))
    counts = stored(counts, "phrase-counts")

    phrases = counts.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
    inner = F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), k -> transform(sequence(1, size(phrase) - k + 1), i -> slice(phrase, i, k))))"
    )
    covering = phrases.where(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    covering = covering.groupBy("phrase").agg(F.max("longer").alias("longer"))
    free = phrases.join(covering, "phrase", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )

    cuts = free.select("phrase", "a", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k")).withColumns(
        {"left": F.expr("slice(phrase, 1, k)"), "right": F.expr("slice(phrase, k + 1, size(phrase) - k)")}
    )
    cuts = cuts.join(counts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left").join(
        counts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right"
    )
    whole = "cast({} as decimal(19, 0))"
    score = F.expr(f"(1000000 * ({whole.format('a')} * {whole.format('a')})) div ({whole.format('l')} * {whole.format('r')})")
    rated = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    names = vocabulary.select("word", "lang", "text")
    rated = rated.select("phrase", "a", "cut.score", "cut.l", "cut.r", F.col("phrase")[0].alias("word")).join(names.drop("text"), "word")

    # Texts decide between ties only, so they are looked up for the phrases that can still be among the first.
    order = [F.col("score").desc(), F.col("a").desc()]
    best = rated.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    spelled = best.select("phrase", F.posexplode("phrase").alias("at", "word")).join(names.drop("lang"), "word")
    spelled = spelled.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("words"))
    best = best.join(spelled, "phrase").withColumn("phrase", F.array_join("words.text", " "))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    return (
        best.withColumn("rank", place.cast("long"))
        .where(F.col("rank") <= top)
        .join(F.broadcast(totals), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
