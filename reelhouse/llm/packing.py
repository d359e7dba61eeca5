"""Packing of documents into padded training batches.

A histogram of piece lengths over the whole corpus goes into a dynamic program
that finds the length buckets with the least padding.  Batches of a fixed token
budget then form inside each bucket.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.rows import in_small_batches
from reelhouse.llm.text_bytes import slices
from reelhouse.operators.graph import stored

#: Pre-tokenization pattern of the byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is encoded at once.
SPACE_CHARS = 100_000
_LONG_SPACE = re.compile(rf"(\s{{{SPACE_CHARS}}})")
#: Pieces that are numbered together; a larger bucket is dealt into shards, each with its own last batch.
SHARD_PIECES = 200_000
#: Pieces up to which their places are broadcast to the tokens; beyond, both are joined by key.
BROADCAST_PIECES = 1_000_000


def default_vocabulary() -> str:
    """Path of the byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encode(encoder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The tokens of a text, encoded whole.

    The encoder's pattern gives up on white space of about a million characters.
    Texts with so much are cut within it; their tokens still spell the same text.
    """
    if not text:
        return np.zeros(0, np.uint32)
    parts = _LONG_SPACE.split(text) if len(text) > SPACE_CHARS else [text]
    return np.concatenate([encoder.encode_to_numpy(part) for part in parts if part])


def token_pieces(docs: DataFrame, max_tokens: int, vocabulary: str | None = None) -> DataFrame:
    """The BPE tokens of each text in pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``n_tokens`` and
    ``tokens``.  Texts are encoded whole; empty and null ones have no piece.
    """
    with open(vocabulary or default_vocabulary(), "rb") as lines:
        ranks = lines.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoder = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [_encode(encoder, t) for t in part.column("text").to_pylist()]
                totals = np.array([len(t) for t in texts])
                n_pieces = -(-totals // max_tokens)
                row = np.repeat(np.arange(len(texts)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                n_tokens = np.minimum(totals[row] - piece * max_tokens, max_tokens)
                bounds = np.concatenate([[0], np.cumsum(n_tokens)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(bounds, np.concatenate(texts).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), *map(pa.array, (piece, piece * max_tokens, n_tokens)), tokens],
                    names=["doc_id", "piece", "start", "n_tokens", "tokens"],
                )

    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(run, "doc_id long, piece long, start long, n_tokens long, tokens array<int>")


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Upper bounds of at most ``n_buckets`` length buckets that need the least padding in total.

    ``lengths`` are the different lengths in rising order.  The best division of
    the first lengths into k buckets extends a best division into k - 1.
    """
    n = len(lengths)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    best = np.concatenate([[0], np.full(n, np.iinfo(np.int64).max // 4)])
    cuts = []
    for _ in range(min(n_buckets, n)):
        padded, cut = np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
        for j in range(1, n + 1):
            totals = best[:j] + lengths[j - 1] * (before[j] - before[:j])
            cut[j] = totals.argmin()
            padded[j] = totals[cut[j]]
        cuts.append(cut)
        best = padded
        best[0] = np.iinfo(np.int64).max // 4 if n else 0
    bounds, j = [], n
    for cut in reversed(cuts):
        bounds.append(int(lengths[j - 1]))
        j = cut[j]
    return bounds[::-1]


def pack(
    docs: DataFrame,
    *,
    max_tokens: int = 2048,
    batch_tokens: int = 65_536,
    n_buckets: int = 16,
    vocabulary: str | None = None,
) -> DataFrame:
    """Assign every piece of every document to a padded batch.

    A text longer than ``max_tokens`` gives several pieces.  Returns a row for
    each piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``n_tokens`` (its
    place in the document's tokens), ``padded_tokens`` (its bucket's bound),
    ``shard``, ``batch`` and ``tokens`` (its token ids, without padding).  Rows
    with the same ``padded_tokens``, ``shard`` and ``batch`` form one batch of at
    most ``batch_tokens`` tokens with padding.  Empty and null texts have no
    tokens and so no piece.

    Tokens are stored first.  Only lengths are counted and numbered, and the
    places found join the tokens by the number of their stored row.
    """
    if batch_tokens < max_tokens:
        raise ValueError("batch_tokens must hold at least one piece of max_tokens")
    encoded = token_pieces(docs, max_tokens, vocabulary).withColumn("row", F.monotonically_increasing_id())
    encoded = stored(encoded, "tokens")
    pieces = encoded.drop("tokens")
    # One row for each length: at most max_tokens rows, whatever the corpus holds.
    histogram = pieces.groupBy("n_tokens").count().toPandas().sort_values("n_tokens")
    lengths, counts = histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy()
    bounds = bucket_bounds(lengths, counts, n_buckets) or [max_tokens]
    held = np.bincount(np.searchsorted(bounds, lengths), weights=counts, minlength=len(bounds))
    shards = F.array(*[F.lit(int(-(-n // SHARD_PIECES)) or 1) for n in held])

    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("n_tokens"))) + 1
    placed = pieces.withColumn("bucket", bucket).select(
        "*",
        F.element_at(F.array(*map(F.lit, bounds)), F.col("bucket")).cast("long").alias("padded_tokens"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.element_at(shards, F.col("bucket"))).alias("shard"),
    )
    order = Window.partitionBy("padded_tokens", "shard").orderBy(F.xxhash64("piece", "doc_id"), "doc_id", "piece", "row")
    rows = F.floor(F.lit(batch_tokens) / F.col("padded_tokens"))
    places = placed.withColumn("batch", F.floor((F.row_number().over(order) - 1) / rows)).select("row", "padded_tokens", "shard", "batch")
    places = F.broadcast(places) if counts.sum() <= BROADCAST_PIECES else places
    return encoded.join(places, "row").select(
        "doc_id", "piece", "start", "n_tokens", "padded_tokens", "shard", "batch", "tokens"
    )
