"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes in their own way.  Where a token of each ends,
the text falls into groups of tokens that cover the same bytes.  Groups are found
by pointer jumping: every token points to the farthest token that overlaps it, and
doubling these steps leads each to the last token of its group.

The first tokenizer is a byte-level BPE vocabulary, the second a piece vocabulary
with byte fallback.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.rows import in_small_batches
from reelhouse.llm.text_bytes import rows_of, slices, sums_between
from reelhouse.operators.graph import stored

#: Different words whose tokens a Python worker remembers.
KNOWN_WORDS = 500_000
#: Token pairs of a group that are written out one by one; larger groups are counted by their different tokens.
GROUP_PAIRS = 1024
#: Bits that the second id of a pair takes in the number that stands for both.
PAIR_BITS = 32
#: Pairs of token ids whose counts travel to the tasks at once (17 bytes each).
BLOCK_PAIRS = 4_000_000

_WORDS = regex.compile(r"(?<=\S)(?= \S)")
_UNEVEN = regex.compile(r"^\s|\s$| \s|\s ")
_ENDINGS = [",", "|", ";", ""]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary.

    Its entries write a byte as the character with that code if it is printable,
    and the others, in order, as characters from code 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    entries = sorted((i, token) for token, i in tokenizer.get_vocab().items())
    return [bytes(byte_of[c] for c in token) for _, token in entries]


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece of a vocabulary that writes spaces as U+2581."""
    return [
        bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(model.id_to_piece(i) for i in range(model.get_piece_size()))
    ]


class _Lists:
    """Lists of numbers, one after another in an array."""

    def __init__(self) -> None:
        self.values, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def extend(self, lists: list[list[int]]) -> None:
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(x) for x in lists], dtype=np.int64)])
        self.values = np.concatenate([self.values, *[np.array(x, dtype=np.int64) for x in lists]])

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen lists in a row, and where each begins."""
        sizes = np.diff(self.first)[which]
        first = np.concatenate([[0], np.cumsum(sizes)])
        return self.values[np.arange(first[-1]) + np.repeat(self.first[which] - first[:-1], sizes)], first


class _Encoders:
    """Encodes texts with both tokenizers, each different word only once.

    Texts are cut before every space that stands between two other characters.
    Both tokenizers begin a token there: byte-level BPE splits texts so, and no
    piece may hold a character before a space.
    """

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(byte_vocabulary), sentencepiece.SentencePieceProcessor(model_proto=piece_vocabulary)
        self.a.encode_special_tokens = True
        self.a_bytes, self.b_bytes = byte_level_tokens(self.a), piece_tokens(self.b)
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes):
            raise ValueError("a piece holds a space after another character")
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes)]
        numbers = range(max(map(len, self.sizes)))
        self.written = pa.array([f"{i}{end}" for i in numbers for end in _ENDINGS], pa.large_string())
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.exact = (_Lists(), _Lists()), np.zeros(0, dtype=bool)

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        whole = [f" {w}" for w in words]
        a = [e.ids for e in self.a.encode_batch_fast(whole, add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        same = [
            b"".join([self.a_bytes[i] for i in x]) == b"".join([self.b_bytes[i] for i in y]) == w.encode()
            for x, y, w in zip(a, b, whole)
        ]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.exact = np.concatenate([self.exact, same])
        for lists, new in zip(self.tokens, (a, b)):
            lists.extend(new)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of all texts with each tokenizer, and where each text's tokens begin.

        Null and empty texts, and those that a tokenizer doesn't give back
        unchanged, have no tokens.
        """
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = [
            [] if not t else [w[1:] for w in _WORDS.split(f" {t}")] if _UNEVEN.search(t) else t.split(" ") for t in texts
        ]
        everything = [w for ws in words for w in ws]
        self._learn(list(dict.fromkeys(w for w in everything if w not in self.known)))
        codes = np.array([self.known[w] for w in everything], dtype=np.int64)
        first = np.cumsum([0, *map(len, words)])
        whole = sums_between(~self.exact[codes], first) == 0
        codes = codes[np.repeat(whole, np.diff(first))]
        first = np.concatenate([[0], np.cumsum(np.diff(first) * whole)])
        found = [lists.take(codes) for lists in self.tokens]
        return [ids for ids, _ in found], [begins[first] for _, begins in found]


@lru_cache(maxsize=1)
def _encoders(byte_vocabulary: str, piece_vocabulary: bytes) -> _Encoders:
    return _Encoders(byte_vocabulary, piece_vocabulary)


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the byte offsets where the tokens of two tokenizers end.

    Both end at the same last byte.  Groups are numbered from 0 in text order.
    """
    n = len(a_ends)
    # The farthest token that overlaps another one holds its last byte; of two that end together, the second one counts.
    over_a = np.searchsorted(b_ends, a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    last = a_ends[over_b] == b_ends
    target = np.concatenate([n + over_a, np.where(last, n + np.arange(len(b_ends)), over_b)])
    while True:
        ahead = target[target]
        if (ahead == target).all():
            break
        target = ahead
    group = (np.cumsum(last) - 1)[target - n]
    return group[:n], group[n:]


def _linked_pairs(ids: list[np.ndarray], groups: tuple[np.ndarray, ...], text: np.ndarray) -> tuple:
    """Each text's different linked id pairs, as one number each, and how often they are linked.

    ``text`` is the text of each group.
    """
    n_groups = len(text)
    n_a, n_b = (np.bincount(g, minlength=n_groups) for g in groups)
    begin_a, begin_b = (np.cumsum(n) - n for n in (n_a, n_b))
    small = n_a * n_b <= GROUP_PAIRS
    cells = np.where(small, n_a * n_b, 0)
    group = np.repeat(np.arange(n_groups), cells)
    row, column = np.divmod(np.arange(len(group)) - np.repeat(np.cumsum(cells) - cells, cells), n_b[group])
    keys = [(ids[0][begin_a[group] + row] << PAIR_BITS) | ids[1][begin_b[group] + column]]
    texts, times = [text[group]], [np.ones(len(group), dtype=np.int64)]
    for g in np.flatnonzero(~small).tolist():
        (a, times_a), (b, times_b) = (
            np.unique(x[begin[g] : begin[g] + n[g]], return_counts=True)
            for x, begin, n in ((ids[0], begin_a, n_a), (ids[1], begin_b, n_b))
        )
        keys.append(((a[:, None] << PAIR_BITS) | b).ravel())
        times.append((times_a[:, None] * times_b).ravel())
        texts.append(np.full(len(keys[-1]), text[g]))
    keys, texts, times = map(np.concatenate, (keys, texts, times))
    order = np.lexsort((keys, texts))
    keys, texts = keys[order], texts[order]
    begins = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])])[: len(keys)])
    return keys[begins], texts[begins], np.add.reduceat(times[order], begins) if len(begins) else times


def _as_lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(first.astype(np.int32), values)


def _aligned(part: pa.RecordBatch, encoders: _Encoders) -> pa.RecordBatch:
    ids, first = encoders.encode(part.column("text").to_pylist())
    ends = [np.cumsum(sizes[x]) for sizes, x in zip(encoders.sizes, ids)]
    groups = token_groups(*ends)
    counts = [np.diff(f) for f in first]
    n_groups = int(groups[1][-1]) + 1 if len(groups[1]) else 0
    per_group = [np.bincount(g, minlength=n_groups) for g in groups]
    # A text's last token ends its last group.
    group_first = np.concatenate([[0], groups[1] + 1])[first[1]]
    text = rows_of(group_first)
    pairs, pair_text, times = _linked_pairs(ids, groups, text)
    pair_first = np.searchsorted(pair_text, np.arange(part.num_rows + 1))

    # Written groups: both kinds of tokens in their order, with what follows each of them.
    begins = [np.cumsum(n) - n for n in per_group]
    place = [np.arange(len(ids[0])) + begins[1][groups[0]], np.arange(len(ids[1])) + (begins[0] + per_group[0])[groups[1]]]
    code = np.zeros(sum(map(len, ids)), dtype=np.int64)
    for x, where in zip(ids, place):
        code[where] = x * len(_ENDINGS)
    code[place[0][begins[0] + per_group[0] - 1]] += 1
    code[place[1][begins[1] + per_group[1] - 1]] += 2
    bounds = first[0] + first[1]
    code[bounds[1:][counts[1] > 0] - 1] += 1
    written = encoders.written.take(pa.array(code))
    offsets = np.frombuffer(written.buffers()[1], dtype=np.int64)[: len(code) + 1] if len(code) else np.zeros(1, np.int64)
    body = pa.py_buffer(np.ascontiguousarray(offsets[bounds]))
    texts = pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, body, written.buffers()[2] or pa.py_buffer(b"")])
    numbers = [*counts, np.diff(group_first), sums_between(per_group[0] * per_group[1], group_first)]
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), *map(pa.array, numbers), texts.cast(pa.string()), _as_lists(pairs, pair_first), _as_lists(times, pair_first)],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
    )


def align_tokens(docs: DataFrame, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None) -> DataFrame:
    """Cut each text into groups of tokens that cover the same bytes with both tokenizers.

    ``docs`` needs ``doc_id`` and ``text``; the vocabularies are paths and by
    default the ones in the folder that TOKENIZER_DIR names.  A text is encoded
    whole, with a space before it.  Returns a row for each document: the numbers
    ``n_a`` and ``n_b`` of its tokens, ``n_groups``, ``n_links`` (pairs of one
    token of each kind in the same group), ``groups`` (token ids, written
    ``a1,a2|b1;a3|b2``), its different linked ``pairs`` of ids (each one number)
    and the ``times`` each is linked.  Null and empty texts, and texts that a
    tokenizer doesn't give back unchanged, have no tokens, an empty ``groups`` and
    no pairs.
    """
    with open(byte_vocabulary or _file("byte_bpe_50k.json"), encoding="utf-8") as lines:
        a = lines.read()
    with open(piece_vocabulary or _file("piece_bpe_32k.model"), "rb") as content:
        b = content.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _aligned(part, _encoders(a, b))

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>",
    )


def _sums(block: pa.Table):
    """Sums over the links of each row whose pair is in a block of counted pairs."""
    order = np.argsort(block.column("pair").to_numpy())
    known, count, best = (block.column(c).to_numpy()[order] for c in ("pair", "documents", "best"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())])
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = np.where(known[at] == pairs, times, 0)
            sums = [pa.array(sums_between(times * x[at], first)) for x in (best, count)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums], names=["row", "n_best", "count_sum"])

    return run


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate the links of each document by how many documents of the corpus hold the same pair of ids.

    ``aligned`` has the rows of :func:`align_tokens`, with any of its columns but
    the last two left out.  Replaces ``pairs`` and ``times`` by ``n_best``, the
    links whose pair is the commonest of its first id (ties count), and
    ``count_sum``, the sum of all links' document counts.

    The counted pairs go to the tasks in blocks of bounded size, so neither the
    vocabularies nor the corpus limit what is counted.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    pairs = stored(pairs.withColumn("a", F.shiftright("pair", PAIR_BITS)), "token-pairs")
    # One row for each id of the first vocabulary at most.
    firsts = pairs.groupBy("a").agg(F.max("documents").alias("most"), F.count("*").alias("n"))
    sizes = firsts.select("a", "n").toPandas().sort_values("a")
    rated = pairs.join(F.broadcast(firsts), "a").select("a", "pair", "documents", (F.col("documents") == F.col("most")).alias("best"))

    found = []
    for _, ids in sizes.groupby(sizes["n"].cumsum() // BLOCK_PAIRS)["a"]:
        block = rated.where(F.col("a").between(int(ids.iloc[0]), int(ids.iloc[-1]))).drop("a").toArrow()
        sums = aligned.select("row", "pairs", "times").mapInArrow(_sums(block), "row long, n_best long, count_sum long")
        found.append(stored(sums, "rated-links"))
    rest = aligned.drop("pairs", "times")
    if not found:
        return rest.drop("row").withColumns({c: F.lit(0).cast("long") for c in ("n_best", "count_sum")})
    total = reduce(DataFrame.union, found).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rest.join(total, "row").drop("row")
