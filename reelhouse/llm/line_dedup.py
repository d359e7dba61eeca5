"""Reversible removal of lines that many documents share.

The state is a reference table, with a row for each long line and document that
holds it, so documents can be added and taken out again at any time.  Counts of
references are exact.  Sharded cuckoo filters over the lines that are frequent
enough let a scan of new texts pass over nearly all other lines at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.cuckoo import CuckooFilter
from reelhouse.llm.rows import carry, in_small_batches, narrow, restore
from reelhouse.llm.text_bytes import NOT_SPACE, STARTS_CHARACTER, Texts, rows_of, slices, sums_between
from reelhouse.operators.graph import stored

#: Keys of one filter shard, about 2.5 bytes each.
SHARD_KEYS = 1_000_000
#: Frequent lines up to which their filters are sent to every task (about 50 MB); beyond, references go to their filter.
FILTERED_KEYS = 20_000_000
#: References that go to one copy of a filter.
GROUP_REFERENCES = 5_000_000
#: Documents with lines to drop up to which their lists are broadcast, and lines in these lists.
BROADCAST_DROPS = 1_000_000

_REFERENCES = "line long, line_check long, doc_id long"


class _Lines:
    """Lines of a slice of texts with 128-bit keys: outer ASCII white space stripped, A-Z in lower case."""

    def __init__(self, texts: Texts):
        lower = texts.lower()
        self.starts, self.ends, self.first = texts.lines()
        starts, ends, _ = lower.spans(NOT_SPACE)
        words = np.searchsorted(starts, np.append(self.starts, len(texts.data)))
        full = words[1:] > words[:-1]
        begin, end = self.starts.copy(), self.starts.copy()
        begin[full] = starts[words[:-1][full]]
        end[full] = ends[words[1:][full] - 1]
        points = np.concatenate([[0], np.cumsum(STARTS_CHARACTER[texts.data])])
        self.n_chars = points[end] - points[begin]
        self.key, self.check = (lower.hashes(begin, end, seed).view(np.int64) for seed in (0, 1))


def line_references(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """A row for each document and different line of at least ``min_chars`` characters in it.

    Documents without an id, and null texts, have no references.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = _Lines(Texts.of(part.column("text")))
                long = lines.n_chars >= min_chars
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)[rows_of(lines.first)[long]]
                rows = np.unique(np.stack([lines.key[long], lines.check[long], ids]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], names=["line", "line_check", "doc_id"])

    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return docs.mapInArrow(run, _REFERENCES)


def add_documents(references: DataFrame, docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """The reference table after documents came in."""
    return references.unionByName(line_references(docs, min_chars))


def remove_documents(references: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The reference table after the documents with these ``doc_id`` went out."""
    return references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti").select(references.columns)


def frequent_lines(references: DataFrame, min_docs: int = 5) -> DataFrame:
    """Lines that at least ``min_docs`` documents hold, with that number and the largest of the ids."""
    return (
        references.groupBy("line", "line_check")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("owner"))
        .where(F.col("n_docs") >= min_docs)
    )


def build_filters(lines: DataFrame, shards: int) -> DataFrame:
    """A cuckoo filter for each shard of ``lines``: ``shard`` and ``filter``."""

    def build(table: pa.Table) -> pa.Table:
        keys = table.column("line").to_numpy().view(np.uint64)
        return pa.table({"shard": table.column("shard").slice(0, 1), "filter": [CuckooFilter.of(keys).to_bytes()]})

    return lines.select("line", _shard(shards)).groupBy("shard").applyInArrow(build, "shard int, filter binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int) -> DataFrame:
    """Filters after the frequent lines changed: new ones go in, former ones come out.

    A shard that has become too full for its new lines is built anew from ``after``.
    """
    keys = ["line", "line_check"]
    came = after.join(before, keys, "left_anti").select("line", F.lit(1).alias("change"))
    went = before.join(after, keys, "left_anti").select("line", F.lit(-1).alias("change"))
    stay = after.join(before, keys, "left_semi").select("line", F.lit(0).alias("change"))
    changes = came.union(went).union(stay).select("line", "change", _shard(shards))

    def update(old: pa.Table, new: pa.Table) -> pa.Table:
        lines, change = new.column("line").to_numpy().view(np.uint64), new.column("change").to_numpy()
        shard = (old if old.num_rows else new).column("shard").slice(0, 1)
        if old.num_rows:
            found = CuckooFilter.from_bytes(old.column("filter")[0].as_py())
            found.remove(lines[change < 0])
        if not old.num_rows or not found.add(lines[change > 0]):
            found = CuckooFilter.of(lines[change >= 0])
        return pa.table({"shard": shard, "filter": [found.to_bytes()]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(update, "shard int, filter binary")


def _shard(shards: int):
    """The filter that a line belongs to; it takes other bits of the key than the filters use."""
    return F.pmod(F.shiftrightunsigned("line", 20), F.lit(shards)).cast("int").alias("shard")


@dataclass(frozen=True)
class LineIndex:
    """What is known of the long lines of a set of documents, as stored tables.

    ``references`` has a row for each line and document, ``frequent`` one for
    each line of at least ``min_docs`` documents, and ``filters`` a cuckoo filter
    over the frequent lines of each shard.
    """

    references: DataFrame
    frequent: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int


def index_lines(docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
    """Index the lines of ``docs`` (``doc_id`` and ``text``)."""
    references = stored(line_references(narrow(in_small_batches(docs)), min_chars), "line-references")
    frequent = stored(frequent_lines(references, min_docs), "frequent-lines")
    return _with_filters(references, frequent, min_chars, min_docs)


def _with_filters(references: DataFrame, frequent: DataFrame, min_chars: int, min_docs: int) -> LineIndex:
    shards = -(-frequent.count() // SHARD_KEYS) or 1
    filters = stored(build_filters(frequent, shards), "line-filters")
    return LineIndex(references, frequent, filters, shards, min_chars, min_docs)


def change_index(index: LineIndex, *, added: DataFrame | None = None, removed: DataFrame | None = None) -> LineIndex:
    """The index after documents went out (``removed`` has their ``doc_id``) and others came in.

    A document whose text changed is given in both.  Only lines of these
    documents are counted again, and the filters take in and give back single
    lines, unless there are by now far too many for them.
    """
    references, changed = index.references, index.references.limit(0)
    if removed is not None:
        changed = references.join(removed.select("doc_id").distinct(), "doc_id", "left_semi").select(references.columns)
        references = remove_documents(references, removed)
    if added is not None:
        new = stored(line_references(narrow(in_small_batches(added)), index.min_chars), "new-references")
        references, changed = references.unionByName(new), changed.unionByName(new)
    references = stored(references, "line-references")
    keys = ["line", "line_check"]
    changed = stored(changed.select(keys).distinct(), "changed-lines")
    recounted = frequent_lines(references.join(changed, keys, "left_semi"), index.min_docs)
    frequent = stored(index.frequent.join(changed, keys, "left_anti").unionByName(recounted), "frequent-lines")
    if frequent.count() > 2 * SHARD_KEYS * index.shards:
        return _with_filters(references, frequent, index.min_chars, index.min_docs)
    filters = stored(update_filters(index.filters, index.frequent, frequent, index.shards), "line-filters")
    return LineIndex(references, frequent, filters, index.shards, index.min_chars, index.min_docs)


def _maybe_frequent(index: LineIndex) -> DataFrame:
    """References that pass the filters: all to a frequent line, and a few others."""
    if index.frequent.count() > FILTERED_KEYS:
        return _filtered_by_shard(index)
    shards = index.shards
    filters = {r["shard"]: bytes(r["filter"]) for r in index.filters.toLocalIterator()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {k: CuckooFilter.from_bytes(v) for k, v in filters.items()}
        for batch in batches:
            keys = batch.column("line").to_numpy().view(np.uint64)
            shard = (keys >> np.uint64(20)) % np.uint64(shards)
            found = np.zeros(len(keys), dtype=bool)
            for k, table in tables.items():
                own = np.flatnonzero(shard == k)
                found[own] = table.contains(keys[own])
            yield batch.filter(pa.array(found))

    return index.references.mapInArrow(run, _REFERENCES)


def _filtered_by_shard(index: LineIndex) -> DataFrame:
    """The same with each filter sent only to references of its shard.

    A shard with many references, such as those to one very common line, is
    dealt into groups by document, and each group gets a copy of the filter.
    """
    references = index.references.select("*", _shard(index.shards))
    groups = F.ceil(F.count(F.lit(1)) / GROUP_REFERENCES).cast("int").alias("groups")
    groups = stored(references.groupBy("shard").agg(groups), "filter-groups")
    dealt = references.join(groups, "shard").withColumn("group", F.pmod(F.xxhash64("doc_id"), "groups").cast("int")).drop("groups")
    numbers = F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")
    copies = index.filters.join(groups.select("shard", numbers), "shard")

    def run(filters: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.select(["line", "line_check", "doc_id"])
        if not filters.num_rows:
            return rows.slice(0, 0)
        table = CuckooFilter.from_bytes(filters.column("filter")[0].as_py())
        return rows.filter(pa.array(table.contains(rows.column("line").to_numpy().view(np.uint64))))

    keys = ["shard", "group"]
    return copies.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(run, _REFERENCES)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the lines whose keys are listed in ``dropped`` and count all and dropped lines."""
    for batch in batches:
        for part in slices(batch, "text"):
            texts = Texts.of(part.column("text"))
            lines = _Lines(texts)
            n_lines, n_dropped = np.diff(lines.first), np.zeros(len(texts), dtype=np.int64)
            out = part.column("text").to_pylist()
            dropped = part.column("dropped")
            for i in np.flatnonzero(dropped.is_valid().to_numpy(zero_copy_only=False)).tolist():
                a, b = lines.first[i], lines.first[i + 1]
                listed = {(x["line"], x["line_check"]) for x in dropped[i].as_py()}
                keep = [k not in listed for k in zip(lines.key[a:b].tolist(), lines.check[a:b].tolist())]
                out[i] = "\n".join(x for x, k in zip(out[i].split("\n"), keep) if k)
                n_dropped[i] = len(keep) - sum(keep)
            columns = {n: part.column(n) for n in part.schema.names if n != "dropped"}
            columns |= {"text": pa.array(out, pa.string()), "n_lines": pa.array(n_lines), "n_dropped": pa.array(n_dropped)}
            yield pa.RecordBatch.from_pydict(columns)


def drop_shared_lines(
    docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5, index: LineIndex | None = None
) -> DataFrame:
    """Drop long lines that many documents hold from all but the one with the largest id.

    A line counts without outer ASCII white space and with A-Z in lower case.
    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``text`` without
    the dropped lines, ``n_lines`` before dropping (a null or empty text has one)
    and ``n_dropped``.  Rows without an id keep all lines and are not counted as
    holders; rows that share an id count as one document.

    An ``index`` that covers ``docs`` saves reading all texts to count their
    lines; its limits then apply.  After :func:`change_index`, the original texts
    get back lines that are no longer shared.
    """
    docs = narrow(in_small_batches(docs))
    index = index or index_lines(docs, min_chars=min_chars, min_docs=min_docs)
    drops = stored(
        _maybe_frequent(index)
        .join(index.frequent, ["line", "line_check"])
        .where("doc_id < owner")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("line", "line_check")).alias("dropped")),
        "dropped-lines",
    )
    size = drops.agg(F.coalesce(F.sum(F.size("dropped")), F.lit(0))).first()[0]
    joined = docs.join(F.broadcast(drops) if size <= BROADCAST_DROPS else drops, "doc_id", "left")
    counts = {"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}
    return joined.mapInArrow(_rewrite, joined.withColumns(counts).drop("dropped").schema)


def rewrite_documents(docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents with all their columns and without shared lines."""
    return restore(drop_shared_lines(carry(docs), min_chars=min_chars, min_docs=min_docs), docs)
