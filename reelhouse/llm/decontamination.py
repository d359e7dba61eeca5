"""Removal of benchmark passages from training texts.

Each slice of training texts gets an FM-index over its words, in which all
phrases of the benchmark are searched at once.  Occurrences that overlap or
touch are merged into spans, which are reported or cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.fm_index import FMIndex
from reelhouse.llm.rows import carry, in_small_batches, narrow, restore
from reelhouse.llm.text_bytes import ALPHANUMERIC, Texts, rows_of, slices, sums_between
from reelhouse.operators.graph import stored

#: Text of one block of the benchmark, which is sent to every task; a larger benchmark takes several blocks.
BLOCK_BYTES = 32 << 20
#: Training text that one index covers.
SHARD_BYTES = 2 << 20


@dataclass
class Phrases:
    """Windows of benchmark words, as codes in a vocabulary of word hashes."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    owners: dict[int, list[np.ndarray]]
    item_ids: list[str | None]

    @classmethod
    def of(cls, item_ids: list[str | None], texts: list[str | None], size: int) -> Phrases:
        """Every ``size`` consecutive words of an item; an item of fewer words is one phrase."""
        items = Texts.of(pa.array(texts, pa.string())).lower()
        starts, ends, first = items.spans(ALPHANUMERIC)
        vocabulary, codes = np.unique(items.hashes(starts, ends), return_inverse=True)
        found: dict[int, tuple[list, list]] = {}
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if a < b:
                width = min(size, b - a)
                rows, owner = found.setdefault(width, ([], []))
                rows.append(np.lib.stride_tricks.sliding_window_view(codes[a:b] + 1, width))
                owner.append(np.full(b - a - width + 1, i))
        by_length, owners = {}, {}
        for width, (rows, owner) in found.items():
            by_length[width], which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            bounds = np.searchsorted(which.ravel()[order], np.arange(1, len(by_length[width])))
            owners[width] = [np.unique(x) for x in np.split(np.concatenate(owner)[order], bounds)]
        return cls(vocabulary, by_length, owners, item_ids)

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences in texts of hashed words: their word index, length and number of the phrase's owner list.

        Words outside the benchmark's vocabulary cannot belong to an occurrence.
        They divide the texts into passages; those that are long enough to hold a
        phrase are indexed.
        """
        none = np.zeros(0, dtype=np.int64)
        if not self.by_length or not len(hashes):
            return none, none, none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        known = codes > 0
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        begins[first[:-1][first[:-1] < len(known)]] = known[first[:-1][first[:-1] < len(known)]]
        passage = np.cumsum(begins)
        lengths = np.bincount(passage[known], minlength=passage[-1] + 1)
        used = np.flatnonzero(known & (lengths[passage] >= min(self.by_length)))
        if not len(used):
            return none, none, none
        # Leave a place for the separator after each passage.
        shift = np.concatenate([[0], np.cumsum(np.diff(passage[used]) != 0)])
        places = np.arange(len(used)) + shift
        text, word = np.zeros(places[-1] + 2, dtype=np.int64), np.zeros(places[-1] + 2, dtype=np.int64)
        text[places], word[places] = codes[used], used
        index = FMIndex(text, len(self.vocabulary))
        out = []
        for width, phrases in self.by_length.items():
            low, high = index.search(phrases)
            counts = high - low
            rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            out.append((word[index.locate(rows)], np.full(len(rows), width), np.repeat(np.arange(len(phrases)), counts)))
        return tuple(np.concatenate(x) for x in zip(*out))


def _search(phrases: Phrases):
    """Mark the hit words of each text and list the items, adding to what earlier blocks found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                texts = Texts.of(part.column("text")).lower()
                starts, ends, first = texts.spans(ALPHANUMERIC)
                at, width, phrase = phrases.find(texts.hashes(starts, ends), first)
                change = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + width, -1)
                spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
                for i in np.flatnonzero([bool(x) for x in spans]).tolist():
                    for span in spans[i]:
                        a, b = np.searchsorted(starts, texts.bounds[i] + np.array([span["start"], span["end"]]))
                        change[a] += 1
                        change[b] -= 1
                hit = np.cumsum(change[:-1]) > 0
                rows = rows_of(first)
                edge = np.concatenate([[True], (hit[1:] != hit[:-1]) | (rows[1:] != rows[:-1])]) if len(hit) else hit
                begin = np.flatnonzero(edge & hit)
                close = np.append(np.flatnonzero(edge), len(hit))
                close = close[np.searchsorted(close, begin, side="right")]
                row = rows[begin]
                low, high = starts[begin] - texts.bounds[row], ends[close - 1] - texts.bounds[row]
                for i in np.unique(row).tolist():
                    own = row == i
                    spans[i] = [{"start": a, "end": b} for a, b in zip(low[own].tolist(), high[own].tolist())]
                pairs = np.unique(np.stack([rows[at], width, phrase]), axis=1) if len(at) else np.zeros((3, 0), int)
                for i in np.unique(pairs[0]).tolist():
                    own = [phrases.owners[w][p] for _, w, p in pairs[:, pairs[0] == i].T.tolist()]
                    ids = {phrases.item_ids[x] for x in np.unique(np.concatenate(own)).tolist()}
                    items[i] = sorted({*items[i], *ids} - {None})
                columns = {name: part.column(name) for name in part.schema.names}
                columns["spans"] = pa.array(spans, part.schema.field("spans").type)
                columns["items"] = pa.array(items, part.schema.field("items").type)
                columns["n_words"] = pa.array(np.diff(first))
                columns["n_hit"] = pa.array(sums_between(hit, first))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _with_hits(found: DataFrame, block: DataFrame, words: int) -> DataFrame:
    """``found`` with the hits of one block of the benchmark added; the driver keeps none of its phrases."""
    own = block.collect()
    phrases = Phrases.of([r["item_id"] for r in own], [r["text"] for r in own], words)
    return found.mapInArrow(_search(phrases), found.schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, words: int = 10) -> DataFrame:
    """Find every phrase of ``words`` consecutive benchmark words in the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case; an item of fewer words is one phrase.  ``benchmark`` has
    ``item_id`` and ``text`` and is searched in blocks of bounded size, each stored
    before the next is read, so that only one is in memory at a time.

    Returns ``doc_id``, ``text``, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (sorted ids of the items that occur) and ``spans``
    (merged occurrences as byte positions in the text's UTF-8 form).  Null and
    empty texts have no words.  Hits of items without an id count, but have no
    entry in ``items``.
    """
    out = narrow(in_small_batches(docs)).withColumns(
        {
            "spans": F.array().cast("array<struct<start: long, end: long>>"),
            "items": F.array().cast("array<string>"),
            "n_words": F.lit(0).cast("long"),
            "n_hit": F.lit(0).cast("long"),
        }
    )
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        if block:
            out = stored(out, "benchmark-hits")
        out = _with_hits(out, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), words)
    return out


def without_spans(text: Column, spans: Column) -> Column:
    """A text without its ``spans``, which are in order and do not overlap."""
    begins = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(text).cast("long")))

    def rest(data: Column) -> Column:
        pieces = F.zip_with(begins, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")))
        return F.array_join(F.transform(pieces, lambda piece: piece.cast("string")), "")

    # The array of one hands the bytes to the inner function, which would copy the text for every span.
    return F.when(F.size(spans) > 0, F.transform(F.array(text.cast("binary")), rest)[0]).otherwise(text)


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, words: int = 10) -> DataFrame:
    """The documents with all their columns and every found span cut out; other text stays as it is."""
    found = find_benchmark_passages(carry(docs), benchmark, words=words)
    return restore(found.withColumn("text", without_spans(F.col("text"), F.col("spans"))), docs)
