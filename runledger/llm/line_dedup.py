"""Removal of passages that a document shares with an earlier one.

Texts are read as lines: up to a line break, the end of a sentence, a word in
upper case (where text was pasted into a sentence) or one of the words that
their hash picks, so that text without punctuation has short lines too. Documents
that share the hash of a run of lines are paired, each with the earliest document
that holds the run, and their lines are aligned with a patience diff. Common
blocks are then deleted from the later document; the earliest holder keeps its copy.

A run is as long as the shortest block to delete, and one begins with every line.
Each document is aligned only with the first holders of its runs, which keeps the
number of pairs in proportion to the lines, however many documents share one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from runledger.llm.bitmaps import in_bitmap, share_bitmap
from runledger.llm.storage import documents, save, unused_names
from runledger.llm.words import LOWER, Hasher, as_lists, find_words, pieces, run_hashes, span_hashes, text_bytes

#: One in so many different words begins a line wherever it stands.
LINE_STARTERS = 8
#: Shorter common blocks stay: licence lines, greetings, headings.
BLOCK_WORDS = 20
#: Runs that make up more than one in so many of all runs are frequent.
FREQUENT_RUNS = 2000


class Lines(NamedTuple):
    words: np.ndarray  # hash of each word
    edges: np.ndarray  # index of each line's first word, then the number of words
    start: np.ndarray  # byte where each line begins
    first: np.ndarray  # index of each text's first line, then the number of lines
    at: np.ndarray     # byte where each text begins, then the number of bytes


def _lines(piece: pa.RecordBatch) -> Lines:
    data, at = text_bytes(piece.column("text"))
    words = find_words(data, at)
    hashes = Hasher(LOWER[data]).spans(words.start, words.end)
    n = len(words.start)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    begins = np.zeros(n, bool)
    if n:
        last, initial = data[words.end - 1], data[words.start]
        second = data[np.minimum(words.start + 1, len(data) - 1)]
        ended = (last == 46) | (last == 33) | (last == 63)
        upper = ((initial >= 65) & (initial <= 90)) | ((initial == 0xC3) & (second >= 0x80) & (second <= 0x9E))
        begins = upper | (hashes % np.uint64(LINE_STARTERS) == 0)
        begins[1:] |= ended[:-1] | (breaks[words.start[1:]] > breaks[words.end[:-1]])
        begins[words.first[:-1][words.first[:-1] < n]] = True
    edges = np.append(np.flatnonzero(begins), n)
    return Lines(hashes, edges, words.start[edges[:-1]], np.searchsorted(edges[:-1], words.first), at)


def _runs(lines: Lines, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``least`` words or just over, and the text that each is in."""
    end = np.searchsorted(lines.edges, lines.edges[:-1] + least)
    whole = np.flatnonzero(end <= np.repeat(lines.first[1:], np.diff(lines.first)))
    return (span_hashes(lines.words, lines.edges[whole], lines.edges[end[whole]]),
            np.searchsorted(lines.first, whole, side="right") - 1)


def _run_batches(least: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(_runs(_lines(piece), least)[0].view(np.int64))], ["run"])
    return read


def _line_batches(least: int, repeated):
    """Hash and number of words of each line, and the repeated runs, of texts that have any."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            lines = _lines(piece)
            runs, owner = _runs(lines, least)
            found = in_bitmap(repeated, runs)
            counts = np.bincount(owner[found], minlength=piece.num_rows)
            sizes = np.diff(lines.first)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("node"),
                 as_lists(run_hashes(lines.words, lines.edges).view(np.int64), sizes, pa.int64()),
                 as_lists(np.diff(lines.edges).astype(np.int32), sizes, pa.int32()),
                 as_lists(runs[found].view(np.int64), counts, pa.int64())],
                ["id", "node", "lines", "words", "runs"]).filter(pa.array(counts > 0))
    return read


def _wanted_batches(wanted, column: str, inside: bool = True):
    """The rows whose hash is in the map, or those whose hash is not."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = np.full(batch.num_rows, not inside)
            chosen[in_bitmap(wanted, batch.column(column).to_numpy().view(np.uint64))] = inside
            yield batch.filter(pa.array(chosen))
    return pick


def patience_align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of equal positions in both lists, ascending in both.

    Between two matches, the lines that occur once on either side are matched
    in their longest common order, and every match grows over equal
    neighbours; the gaps are then treated alike.
    """
    matches = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        seen_a, seen_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[k]: k for k in range(b0, b1) if seen_b[b[k]] == 1}
        tails, ends, back = [], [], {}
        for k in range(a0, a1):
            if seen_a[a[k]] == 1 and a[k] in place:
                at = bisect_left(tails, place[a[k]])
                back[k] = ends[at - 1] if at else None
                if at == len(tails):
                    tails.append(place[a[k]])
                    ends.append(k)
                else:
                    tails[at], ends[at] = place[a[k]], k
        chain, k = [], ends[-1] if ends else None
        while k is not None:
            chain.append((k, place[a[k]]))
            k = back[k]
        if chain:
            chain.reverse()
            matches.extend(chain)
            edges = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
            gaps.extend((x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:]))
    return sorted(matches)


def shortest_runs(lines: list[int | None], size: dict[int, int], least: int) -> Iterator[tuple[int, int]]:
    """For each line, the shortest run that ends with it and has ``least`` words; all its lines have a size."""
    begin = total = 0
    for end, line in enumerate(lines):
        if line not in size:
            begin, total = end + 1, 0
            continue
        total += size[line]
        while total - size[lines[begin]] >= least:
            total -= size[lines[begin]]
            begin += 1
        if total >= least:
            yield begin, end + 1


def common_blocks(a: list[int], b: list[int], words: list[int], least: int) -> list[tuple[int, int]]:
    """Runs of ``a``'s lines, begin and end, that stand in ``b`` too and have ``least`` words.

    An alignment keeps the order and has no place for lines that occur more
    often in ``a``, so runs of what it leaves are looked up in ``b``.
    """
    runs: list[list[int]] = []
    before = (-2, -2)
    for x, y in patience_align(a, b):
        if (x, y) == (before[0] + 1, before[1] + 1):
            runs[-1][1] = x + 1
        else:
            runs.append([x, x + 1])
        before = (x, y)
    found = [(x, y) for x, y in runs if sum(words[x:y]) >= least]
    left: list[int | None] = list(a)
    for x, y in found:
        left[x:y] = [None] * (y - x)
    size = {line: n for line, n in zip(left, words) if line is not None}
    there = {tuple(b[x:y]) for x, y in shortest_runs(b, size, least)}
    if there:
        found.extend((x, y) for x, y in shortest_runs(left, size, least) if tuple(left[x:y]) in there)
    return sorted(found)


def _align_batches(least: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, sizes = [], []
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500).to_pydict()
                for a, b, words in zip(part["lines"], part["earlier_lines"], part["words"]):
                    cut = {k for begin, end in common_blocks(a, b, words, least) for k in range(begin, end)}
                    blocks.extend(cut)
                    sizes.append(len(cut))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), as_lists(np.array(blocks, np.int32), np.array(sizes, np.int64), pa.int32())],
                ["node", "cut"])
    return align


def first_holders(runs: DataFrame) -> DataFrame:
    """Pairs (``node``, ``earlier``) of each document with the first one that holds one of its runs.

    Few runs can make up more than a small part of all, so these are sent to
    all tasks, and no task gets all documents with a very frequent one.
    """
    holders = save(runs.groupBy("run").agg(F.min("order").alias("first"), F.count("*").alias("size"))
                   .where("size > 1").select("run", "size", F.col("first.node").alias("earlier")), "run-holders")
    often = runs.count() / FREQUENT_RUNS
    frequent = F.broadcast(holders.where(F.col("size") > often).select("run", "earlier"))
    others = runs.join(frequent.select("run"), "run", "left_anti").join(holders.where(F.col("size") <= often), "run")
    found = runs.join(frequent, "run").select("node", "earlier").unionByName(others.select("node", "earlier"))
    return found.where("node != earlier").distinct()


def shared_lines(texts: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``node`` and ``cut`` (line numbers to delete) of documents with shared passages.

    ``texts`` has ``id``, ``text`` and ``node``, which tells documents apart.
    """
    kind = texts.schema["id"].dataType.simpleString()
    repeated = share_bitmap(texts.select("text").mapInArrow(_run_batches(block_words), "run long")
                            .groupBy("run").count().where("count > 1").select("run"))
    lines = save(texts.mapInArrow(_line_batches(block_words, repeated), f"id {kind}, node long, lines array<long>, "
                                  "words array<int>, runs array<long>"), "document-lines")
    runs = lines.select("node", F.struct(F.col("id").isNull().alias("last"), "id", "node").alias("order"),
                        F.explode("runs").alias("run"))
    pairs = save(first_holders(runs), "document-pairs")
    paired = share_bitmap(pairs.select(F.explode(F.array("node", "earlier")).alias("node")).distinct())
    lists = (lines.select("node", "lines", "words")
             .mapInArrow(_wanted_batches(paired, "node"), "node long, lines array<long>, words array<int>")
             .dropDuplicates(["node"]))
    return (pairs.join(lists, "node")
            .join(lists.select(F.col("node").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier")
            .select("node", "lines", "words", "earlier_lines")
            .mapInArrow(_align_batches(block_words), "node long, cut array<int>").where(F.size("cut") > 0)
            .groupBy("node").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("cut")))).alias("cut")))


def _cut_batches(column: str, cut_column: str, names: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, column):
            changed = piece.column(cut_column).is_valid().to_numpy(zero_copy_only=False)
            texts, removed = piece.column(column), np.zeros(piece.num_rows, np.int64)
            if changed.any():
                one = pa.RecordBatch.from_arrays([texts], ["text"])
                _, line_edges, start, first, at = _lines(one)
                words = np.diff(line_edges)
                raw, _ = text_bytes(texts)
                left = texts.to_pylist()
                for row in np.flatnonzero(changed).tolist():
                    gone = np.zeros(first[row + 1] - first[row], bool)
                    gone[piece.column(cut_column)[row].as_py()] = True
                    own = start[first[row]:first[row + 1]]
                    edges = np.append(own, at[row + 1])
                    kept = [raw[at[row]:edges[0]].tobytes()]
                    kept += [raw[edges[k]:edges[k + 1]].tobytes() for k in np.flatnonzero(~gone)]
                    left[row] = b"".join(kept).decode().rstrip() if not gone.all() else ""
                    removed[row] = words[first[row]:first[row + 1]][gone].sum()
                texts = pa.array(left, texts.type)
            columns = [texts if name == column else piece.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*names, "removed_words"])
    return cut


def remove_shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with shared passages deleted from its texts, and ``removed_words``.

    A passage of ``block_words`` or more words stays in the document with the
    lowest id (null ids last) and goes from all later ones, so a later exact
    copy ends up empty. Rows with equal id and text count as one document and
    get the same result. Null and empty texts are returned as they are. A
    column named ``removed_words`` in ``docs`` is replaced.
    """
    docs = docs.drop("removed_words")
    node, cut = unused_names(docs, "node", "cut")
    keyed = docs.withColumn(node, F.when(F.length(text_column) > 0, F.xxhash64(id_column, F.xxhash64(text_column))))
    texts = keyed.where(F.col(node).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(node).alias("node"))
    found = save(shared_lines(texts, block_words), "shared-lines").select(
        F.col("node").alias(node), F.col("cut").alias(cut))
    # Only texts that may lose a line are dealt out by key; the others stay where they are.
    changing, rows = share_bitmap(found.select(node)), keyed.withColumn(node, F.coalesce(node, F.lit(0)))
    changed = (rows.mapInArrow(_wanted_batches(changing, node), rows.schema).join(found, node, "left")
               .select(*docs.columns, cut))
    kept = rows.mapInArrow(_wanted_batches(changing, node, inside=False), rows.schema)
    schema = StructType([*docs.schema.fields, StructField("removed_words", LongType())])
    return (changed.mapInArrow(_cut_batches(text_column, cut, docs.columns), schema)
            .unionByName(kept.select(*docs.columns, F.lit(0).cast("long").alias("removed_words"))))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return remove_shared_passages(documents(spark, folder)).select("doc_id", "text", "removed_words")
