"""Byte-level BPE by replaying the merges over a vocabulary of words.

A text is cut by the split pattern and every distinct word is encoded once.
The new words of a block of texts are encoded together: an inverted index
from each pair of neighbouring tokens to the positions where it stands
applies the merges in rank order, and each merge only updates the neighbours
it touches. Encoded words are remembered for the following blocks of the
task, up to a fixed number of bytes, so memory stays bounded; a word never
depends on another word, so the ids are the same however the texts are
grouped.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import documents
from runledger.llm.token_counts import tokenizer_file
from runledger.llm.words import as_lists, pieces

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How these ranks expect a text to be cut before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
BLOCK_BYTES = 2 << 20
REMEMBERED_BYTES = 64 << 20
DECODED_IDS = 1 << 16
#: What a remembered word takes besides its text and ids.
WORD_OVERHEAD = 150


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in file if line.strip())}


class MergeReplay:
    """Encodes distinct words by merging over all of them at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {(ranks[token[:k]] << 32) + ranks[token[k:]]: rank
                 for token, rank in ranks.items() for k in range(1, len(token))
                 if token[:k] in ranks and token[k:] in ranks}
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()])

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that each pair of neighbours merges into, or -1."""
        pair = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and how many each word has.

        The words lie end to end in one array of tokens, linked to their
        neighbours in the same word. ``places`` is the inverted index: for
        each rank, the positions of pairs that merge into it; entries that a
        merge has overtaken are recognised by ``rank`` and skipped. Where
        pairs of one rank overlap, the left one merges.
        """
        lengths = np.array([len(word) for word in words], np.int64)
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        n = len(ids)
        after = np.arange(1, n + 1)
        before = np.arange(-1, n - 1)
        ends = np.cumsum(lengths)
        after[ends[lengths > 0] - 1] = -1
        before[(ends - lengths)[lengths > 0]] = -1
        rank = np.full(n, -1)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(left: np.ndarray) -> None:
            found = self.ranks_of(ids[left], ids[after[left]])
            rank[left] = found
            left, found = left[found >= 0], found[found >= 0]
            if not len(left):
                return
            order = np.argsort(found, kind="stable")
            left, found = left[order], found[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
            for r, a, b in zip(found[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if r in places:
                    places[r].append(left[a:b])
                else:
                    places[r] = [left[a:b]]
                    heapq.heappush(waiting, r)

        note(np.flatnonzero(after >= 0))
        while waiting:
            lowest = heapq.heappop(waiting)
            found = places.pop(lowest)
            left = found[0] if len(found) == 1 else np.concatenate(found)
            left = left[rank[left] == lowest]
            if len(left) > 1:
                left = np.unique(left)
                chained = after[left[:-1]] == left[1:]
                if chained.any():
                    turn = np.arange(len(left))
                    begins = np.concatenate([[True], ~chained])
                    left = left[(turn - np.maximum.accumulate(np.where(begins, turn, 0))) % 2 == 0]
            elif not len(left):
                continue
            right = after[left]
            following = after[right]
            ids[left] = lowest
            ids[right] = rank[right] = rank[left] = -1
            after[left] = following
            inner = following >= 0
            before[following[inner]] = left[inner]
            earlier = before[left]
            touched = np.concatenate([left[inner], earlier[earlier >= 0]])
            if len(touched):
                note(touched)
        alive = np.concatenate([[0], np.cumsum(ids >= 0)])
        return ids[ids >= 0], alive[ends] - alive[ends - lengths]


@lru_cache(maxsize=2)
def load_replay(path: str) -> MergeReplay:
    return MergeReplay(load_ranks(path))


def encoded_pieces(batches: Iterator[pa.RecordBatch], path: str, pattern: str
                   ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Blocks of rows, and for each row its ids as little-endian 32-bit numbers."""
    replay = load_replay(path)
    cut = regex.compile(pattern).findall
    known: dict[str, bytes] = {}
    held = 0
    for piece in pieces(batches, "text", BLOCK_BYTES):
        texts = [cut(text) for text in piece.column("text").to_pylist()]
        if held > REMEMBERED_BYTES:
            known, held = {}, 0
        new = list(set(chain.from_iterable(texts)).difference(known))
        ids, sizes = replay.encode([word.encode() for word in new])
        packed, ends = ids.astype("<u4").tobytes(), np.cumsum(4 * sizes).tolist()
        known.update(zip(new, [packed[a:b] for a, b in zip([0, *ends], ends)]))
        held += len(packed) + sum(map(getsizeof, new)) + WORD_OVERHEAD * len(new)
        yield piece, [b"".join([known[word] for word in words]) for words in texts]


def _encode_batches(path: str, pattern: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, rows in encoded_pieces(batches, path, pattern):
            sizes = np.array([len(row) // 4 for row in rows], np.int64)
            ids = np.frombuffer(b"".join(rows), "<u4").astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), as_lists(ids, sizes, pa.int32())], ["id", "ids"])
    return encode


def encode_texts(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and ``ids`` (array<int>) of every row's whole text.

    A null or empty text has no ids. Repeated rows and null ids are kept as
    they are. No special tokens are added or recognised.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    picked = docs.select(F.col(id_column).alias("id"),
                         F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return (picked.mapInArrow(_encode_batches(ranks, pattern), f"id {kind}, ids array<int>")
            .withColumnRenamed("id", id_column))


@lru_cache(maxsize=2)
def load_tokens(path: str) -> list[bytes]:
    """The bytes of each id."""
    ranks = load_ranks(path)
    token = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        token[rank] = piece
    return token


def _decode_batches(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = load_tokens(path)
        for batch in batches:
            lists = batch.column("ids")
            at = np.asarray(lists.offsets)
            ids = lists.values.to_numpy(zero_copy_only=False)
            texts = [b"".join([token[i] for i in ids[a:b].tolist()]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), lists, pa.array(texts, pa.binary())], ["id", "ids", "decoded"])
    return decode


def decode_ids(encoded: DataFrame, ranks: str, id_column: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for (null ids: no bytes)."""
    kind = encoded.schema[id_column].dataType.simpleString()
    picked = encoded.select(F.col(id_column).alias("id"),
                            F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return (picked.mapInArrow(_decode_batches(ranks), f"id {kind}, ids array<int>, decoded binary")
            .withColumnRenamed("id", id_column))


def _round_trip_batches(path: str, pattern: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = load_tokens(path)
        for piece, rows in encoded_pieces(batches, path, pattern):
            decoded = []
            for row in rows:
                whole = hashlib.sha256()
                ids = np.frombuffer(row, "<u4")
                for k in range(0, len(ids), DECODED_IDS):
                    whole.update(b"".join([token[i] for i in ids[k:k + DECODED_IDS].tolist()]))
                decoded.append(whole.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array([len(row) // 4 for row in rows], pa.int64()),
                 pa.array([hashlib.sha256(row).hexdigest() for row in rows]), pa.array(decoded)],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return digest


def round_trip_digests(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every row.

    A task encodes a block of texts and decodes it right away, so neither the
    ids nor the decoded texts of more than one block are held.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    picked = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return (picked.mapInArrow(_round_trip_batches(ranks, pattern), f"id {kind}, n_tokens long, ids_sha256 string, "
                                                                   "decoded_sha256 string")
            .withColumnRenamed("id", id_column))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents."""
    return round_trip_digests(documents(spark, folder), tokenizer_file(None, RANK_FILE))
