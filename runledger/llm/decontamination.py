"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over a few consecutive words that ignores some of
them, so a passage is found although single words were exchanged. The seeds
of the benchmark go into a bit map of fixed size, which the tasks test every
document position against; what passes is joined to the benchmark's seeds,
and the words around each hit are compared with the item to confirm an
overlap that tolerates substitutions.

Words are compared without case (A-Z) and ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.bitmaps import in_bitmap, share_bitmap
from runledger.llm.storage import documents, save
from runledger.llm.words import (LOWER, PUNCTUATION, STEP, Hasher, as_lists, find_words, mix, pieces,
                                 text_bytes)
from runledger.sources.tables import table_path

#: Five words each. Together they meet every 13-word overlap with up to two substitutions.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5))
#: Four words each, for items under 13 words: they meet every one that agrees in 80%.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SHORTEST = 5
OVERLAP = 13
SIMILARITY = 0.8


def _folded_words(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(piece.column("text"))
    words = find_words(data, at, PUNCTUATION)
    return Hasher(LOWER[data]).spans(words.start, words.end), words.first


def _seeds(words: np.ndarray, first: np.ndarray, mask: tuple[int, ...], number: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the mask fits into one text, and the seed at each."""
    n = np.maximum(np.diff(first) - mask[-1], 0)
    at = np.repeat(first[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum())
    total = np.full(len(at), number + 1, np.uint64)
    for k, offset in enumerate(mask):
        total += words[at + offset] * STEP[k]
    return at, mix(total)


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        words, first = _folded_words(piece)
        seeds, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        sizes = np.zeros(piece.num_rows, np.int64)
        found = [_seeds(words, first, mask, k) for k, mask in enumerate(MASKS + SHORT_MASKS)]
        for row, (a, b) in enumerate(zip(first, first[1:])):
            if b - a < SHORTEST:
                continue
            for at, seed in found[len(MASKS):] if b - a < OVERLAP else found[:len(MASKS)]:
                own = slice(*np.searchsorted(at, (a, b)))
                seeds.append(seed[own])
                places.append(at[own] - a)
                sizes[row] += len(seed[own])
        seed = np.concatenate(seeds)
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), as_lists(words.view(np.int64), np.diff(first), pa.int64()),
             as_lists(seed.view(np.int64), sizes, pa.int64()),
             as_lists(np.concatenate(places).astype(np.int32), sizes, pa.int32())],
            ["id", "words", "seeds", "places"])


def _hit_batches(bitmap, masks: tuple[tuple[int, ...], ...]):
    """Stretches of a document around the positions whose seeds are in the map."""
    reach = OVERLAP + max(mask[-1] for mask in masks)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words, first = _folded_words(piece)
            hits, seeds = [], []
            for number, mask in enumerate(masks):
                at, seed = _seeds(words, first, mask, number)
                hit = in_bitmap(bitmap, seed)
                hits.append(at[hit])
                seeds.append(seed[hit])
            at, seed = np.concatenate(hits), np.concatenate(seeds)
            if not len(at):
                continue
            order = np.argsort(at, kind="stable")
            at, seed = at[order], seed[order]
            row = np.searchsorted(first, at, side="right") - 1
            new = np.concatenate([[True], (np.diff(at) > 2 * reach) | (np.diff(row) > 0)])
            edges = np.append(np.flatnonzero(new), len(at))
            row = row[edges[:-1]]
            begin = np.maximum(at[edges[:-1]] - reach, first[row])
            end = np.minimum(at[edges[1:] - 1] + reach, first[row + 1])
            sizes = np.diff(edges)
            stretch = np.concatenate([words[a:b] for a, b in zip(begin, end)])
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(row)), pa.array(begin - first[row]),
                 as_lists(stretch.view(np.int64), end - begin, pa.int64()),
                 as_lists(seed.view(np.int64), sizes, pa.int64()),
                 as_lists((at - np.repeat(begin, sizes)).astype(np.int32), sizes, pa.int32())],
                ["id", "begin", "stretch", "seeds", "places"])
    return find


def overlap(stretch: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Where the item, laid over the stretch at ``shift``, agrees closely enough.

    Returns begin and end in the stretch of all windows of ``OVERLAP`` words
    (or the whole item, if shorter) that agree in the share ``SIMILARITY`` of
    their words, and the number of equal words between them.
    """
    begin, end = max(shift, 0), min(shift + len(item), len(stretch))
    width = min(OVERLAP, len(item))
    if end - begin < width:
        return None
    same = np.concatenate([[0], np.cumsum(stretch[begin:end] == item[begin - shift:end - shift])])
    close = np.flatnonzero(same[width:] - same[:-width] >= SIMILARITY * width)
    if not len(close):
        return None
    a, b = int(close[0]), int(close[-1]) + width
    return begin + a, begin + b, int(same[b] - same[a])


def _confirm_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, rows = [], []
        columns = [batch.column(name) for name in ("stretch", "words", "shift", "begin")]
        for k in range(batch.num_rows):
            stretch, item = (np.asarray(c[k].values) for c in columns[:2])
            found = overlap(stretch, item, columns[2][k].as_py())
            if found:
                kept.append(k)
                before = columns[3][k].as_py()
                rows.append((before + found[0], before + found[1], found[2]))
        begin, end, same = zip(*rows) if rows else ((), (), ())
        take = pa.array(kept, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(take), batch.column("item").take(take), pa.array(begin, pa.int64()),
             pa.array(end, pa.int64()), pa.array(same, pa.int64())], ["id", "item", "begin", "end", "same"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id") -> DataFrame:
    """One row per document and benchmark item of which it holds a passage.

    A passage is an overlap of 13 words (or of the whole item, if shorter)
    that agrees in at least 80% of them, word by word. ``begin`` and ``end``
    are word positions in the document, ``same_words`` counts the equal ones;
    of several passages of one item the one with most equal words is given.
    Null and empty texts hold nothing, and items of fewer than five words are
    too short to be told from chance. Rows with a repeated id are reported
    under that id.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    item_kind = benchmark.schema[item_column].dataType.simpleString()

    def picked(table: DataFrame, column: str) -> DataFrame:
        return table.select(F.col(column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))

    items = save(picked(benchmark, item_column).mapInArrow(
        _item_batches, f"id {item_kind}, words array<long>, seeds array<long>, places array<int>")
        .withColumn("item_row", F.monotonically_increasing_id()),
        "benchmark-seeds")
    shared = share_bitmap(items.select(F.explode("seeds").alias("seed")))
    short = not items.where(F.size("words").between(SHORTEST, OVERLAP - 1)).isEmpty()
    hits = save(picked(docs, id_column).mapInArrow(
        _hit_batches(shared, MASKS + SHORT_MASKS if short else MASKS), f"id {kind}, begin long, stretch array<long>, seeds array<long>, "
        "places array<int>").withColumn("row", F.monotonically_increasing_id()), "seed-hits")
    seeds = items.select("item_row", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item_row", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    pairs = (hits.select("row", F.explode(F.arrays_zip("seeds", "places")).alias("h"))
             .select("row", F.col("h.seeds").alias("seed"), F.col("h.places").alias("at"))
             .join(seeds, "seed").select("row", "item_row", (F.col("at") - F.col("place")).alias("shift"))
             .distinct())
    confirmed = (pairs.join(hits.select("row", "id", "begin", "stretch"), "row")
                 .join(items.select("item_row", F.col("id").alias("item"), "words"), "item_row")
                 .select("id", "item", "begin", "stretch", "words", "shift")
                 .mapInArrow(_confirm_batches,
                             f"id {kind}, item {item_kind}, begin long, end long, same long"))
    return (confirmed.groupBy("id", "item").agg(F.max(F.struct("same", "begin", "end")).alias("best"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.begin", "best.end",
                    F.col("best.same").alias("same_words")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold passages of the benchmark."""
    return find_leaks(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
