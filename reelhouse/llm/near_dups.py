"""Near-duplicate documents by HyperMinHash sketches and exact verification.

Two documents are linked when their sets of word shingles have at least the
asked Jaccard similarity.  A document's sketch keeps, for each of a few hundred
buckets of shingle hashes, only the leading-zero count and a short mantissa of
the smallest hash.  Bands of these registers find candidates, an estimate
corrected for accidental register collisions discards most of them, and the
full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.rows import in_small_batches
from reelhouse.llm.text_bytes import NOT_SPACE, Texts, mix, rows_of, slices, sums_between, windows
from reelhouse.operators.graph import connected_components, stored

REGISTERS = 384
#: Chance up to which the bands may miss a pair whose similarity is just the asked one.
MISSED = 1e-6
MANTISSA_BITS = 10
#: Chance that two registers agree though their hashes differ (HyperMinHash paper, equal set sizes).
COLLISION = 0.169919487159739 / 2**MANTISSA_BITS

#: Shingles of one block of a candidate group; a task holds two blocks at most.
BLOCK_SHINGLES = 1_500_000
#: Candidate documents up to which their ids are broadcast to the scan of texts (16 bytes each).
BROADCAST_ROWS = 1_000_000

#: Column that numbers the rows while one document of each group is chosen.
ROW = "number of the row"

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_STRIDES = np.random.default_rng(3).choice([s for s in range(1, REGISTERS) if s % 2 and s % 3], REGISTERS)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted hashes, and each row's first.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text of fewer words has one shingle of all of them; a text
    without words has none.
    """
    texts = texts.lower()
    starts, ends, first = texts.spans(NOT_SPACE)
    hashes, first = windows(texts.hashes(starts, ends), first, size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def sketch(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The registers of each set, as a matrix of 16-bit values.

    A register holds the leading-zero count of the smallest hash in its bucket
    and the bits that follow.  An empty bucket takes over the register of the
    next filled one on its own path through all buckets, so small sets fill
    every band too.  Rows of empty sets stay zero.
    """
    n = len(first) - 1
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    smallest = np.full(n * REGISTERS, _NONE)
    np.minimum.at(smallest, rows_of(first) * REGISTERS + bucket.astype(np.int64), mix(hashes + np.uint64(1)))
    filled = smallest != _NONE
    empty = np.flatnonzero(~filled & np.repeat(np.diff(first) > 0, REGISTERS))
    source, out = empty.copy(), smallest.copy()
    while len(empty):
        row, column = np.divmod(source, REGISTERS)
        source = row * REGISTERS + (column + _STRIDES[empty % REGISTERS]) % REGISTERS
        found = filled[source]
        out[empty[found]] = smallest[source[found]]
        empty, source = empty[~found], source[~found]
    zeros = 63 - np.floor(np.log2(np.maximum(out, 1).astype(np.longdouble))).astype(np.int64)
    after_one = (out << np.minimum(zeros + 1, 63).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    registers = (zeros.astype(np.uint16) << np.uint16(MANTISSA_BITS)) | after_one.astype(np.uint16)
    registers[out == _NONE] = 0
    return registers.reshape(n, REGISTERS)


def band_size(percent: int) -> int:
    """Registers of a band: as many, up to 8, as keep the chance to miss a pair at the limit below :data:`MISSED`."""
    return next((n for n in (8, 6, 4, 3, 2) if (1 - (percent / 100) ** n) ** (REGISTERS // n) < MISSED), 1)


def band_keys(registers: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key for each band of ``size`` registers of each sketch; keys of different bands differ."""
    bands = registers.reshape(-1, REGISTERS // size, size).astype(np.uint64)
    keys = np.arange(1, bands.shape[1] + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(size):
        keys = mix(keys ^ bands[:, :, k])
    return keys


def estimated_similarity(registers: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one sketch against many, corrected for accidental collisions."""
    agreeing = (others == registers).mean(axis=1)
    return (agreeing - COLLISION) / (1 - COLLISION)


def _signatures(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingle_sets(Texts.of(part.column("text")), size)
                counts = np.diff(first)
                ids = [sums_between((h >> np.uint64(1)).astype(np.int64), first) for h in (mix(hashes), mix(~hashes))]
                keys = band_keys(sketch(hashes, first), band_size(percent)).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), *[pa.array(x, mask=counts == 0) for x in ids], lists],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingle_sets(Texts.of(part.column("text")), size)
                body = pa.py_buffer(np.ascontiguousarray(hashes))
                binary = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first * 8), body])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("cluster"), part.column("blocks"), binary.cast(pa.binary())],
                    names=["doc_id", "cluster", "blocks", "shingles"],
                )

    return run


def linked_groups(hashes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each shingle set, the index of a set in its group of linked sets.

    A breadth-first search over sets not yet reached: each step compares one
    set with all of them at once, by size, sketch and then exact overlap.  Near
    copies are reached in the first steps and never compared with each other.
    """
    codes = np.unique(hashes, return_inverse=True)[1]
    sizes, registers = np.diff(first), sketch(hashes, first)
    marked = np.zeros(len(hashes) + 1, dtype=bool)
    group = np.arange(len(sizes))
    unseen = np.flatnonzero(sizes)
    while len(unseen):
        root, unseen = unseen[0], unseen[1:]
        frontier = [root]
        while frontier and len(unseen):
            x = frontier.pop()
            small, large = np.minimum(sizes[x], sizes[unseen]), np.maximum(sizes[x], sizes[unseen])
            maybe = np.flatnonzero(100 * small >= percent * large)
            if len(maybe):
                # Six standard deviations below the limit; a sketch of a small set has that set's own variance.
                margin = 6 * np.sqrt(0.25 * (1 / REGISTERS + 1 / small[maybe]))
                close = estimated_similarity(registers[x], registers[unseen[maybe]]) >= percent / 100 - margin
                maybe = maybe[close]
            others = unseen[maybe]
            begins = np.concatenate([[0], np.cumsum(sizes[others])])
            at = np.arange(begins[-1]) + np.repeat(first[others] - begins[:-1], sizes[others])
            own = codes[first[x] : first[x + 1]]
            marked[own] = True
            shared = sums_between(marked[codes[at]], begins)
            marked[own] = False
            linked = maybe[100 * shared >= percent * (sizes[x] + sizes[others] - shared)]
            group[unseen[linked]] = root
            frontier.extend(unseen[linked].tolist())
            unseen = np.delete(unseen, linked)
    return group


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
        group = linked_groups(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), percent)
        linked = group != np.arange(len(group))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    return run


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have ``100 * shared >= percent * union``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns a row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether
    the row is its group's representative).

    Documents with equal shingle sets form one class and are sketched as one
    row from then on, so mass copies cost nothing more.  Texts without words,
    and null texts, are linked with nothing.  Rows without an id join their
    equal sets only, and are kept if no equal set has an id.  Rows that share
    an id are treated as one document.

    Within a candidate group only a spanning set of links is found.  A group too
    large for one task is dealt into blocks, and every pair of blocks is
    searched, so no link is lost.  The bands follow ``percent``: a pair of just
    that similarity is missed with a probability of 2e-7 at 85 and 4e-9 at 80.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
    signatures = stored(
        docs.mapInArrow(
            _signatures(shingle_words, percent),
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>",
        ),
        "signatures",
    )
    classes = stored(
        signatures.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
        ),
        "classes",
    )
    keyed = classes.where("node is not null").select("node", F.explode("bands").alias("key"))
    buckets = (
        keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    )
    candidates = keyed.join(buckets, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(candidates.distinct())

    members = clusters.join(classes.select("node", "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = stored(
        members.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks"),
        "candidates",
    )
    chosen = F.broadcast(members) if members.count() <= BROADCAST_ROWS else members
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    blocks = (
        docs.join(chosen, "doc_id")
        .mapInArrow(_sets(shingle_words), "doc_id long, cluster long, blocks long, shingles binary")
        .select("doc_id", "cluster", "shingles", block.alias("block"), other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    links = blocks.groupBy("cluster", "low", "high").applyInArrow(_links(percent), "a long, b long")
    components = connected_components(links)

    groups = (
        classes.join(components, "node", "left")
        .where("copies > 1 or component is not null")
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    )
    return (
        signatures.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(groups, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def keep_representatives(docs: DataFrame, *, shingle_words: int = 5, percent: int = 85) -> DataFrame:
    """One document of each group of near-duplicates, with all columns.

    Every row counts as a document of its own, so different texts that share an
    id, or have none, all stay.  Of equal rows with any text, one stays.
    """
    numbered = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    verdicts = near_duplicates(
        numbered.select(F.col(f"`{ROW}`").alias("doc_id"), "text"), shingle_words=shingle_words, percent=percent
    )
    copies = stored(verdicts.where(~F.col("kept")).select(F.col("doc_id").alias(ROW)), "removed-documents")
    copies = F.broadcast(copies) if copies.count() <= BROADCAST_ROWS else copies
    return numbered.join(copies, ROW, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
