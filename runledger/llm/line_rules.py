"""Quality rules on documents, with boilerplate found by cross-document line frequency.

Lines are normalised (A-Z lower-cased, white space collapsed) and hashed. Per
host, each line is counted in distinct documents, exact copies included. Lines
in more documents than the limit are boilerplate; a document that loses too
much to them is rejected, as is one that fails the rules on its own words.
Where one of many exact copies should stay, remove copies first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import documents, save
from runledger.llm.words import (LOWER, Hasher, as_lists, find_words, pieces, run_hashes, sequence_hash,
                                 text_bytes, windows)

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True
WINDOW = 8

PROFILE = ("id {id}, host string, digest long, n_words long, word_chars long, n_symbols long, "
           "n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<int>")


def _sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[at[1:]] - total[at[:-1]]


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        data, at = text_bytes(piece.column("text"))
        words = find_words(data, at)
        exact = Hasher(data)
        spelled = exact.spans(words.start, words.end)
        folded = Hasher(LOWER[data]).spans(words.start, words.end)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[words.start] += 1
        inside[words.end] -= 1
        letters = (np.cumsum(inside[:-1]) > 0) & ((data & 0xC0) != 0x80)

        lines = find_words(data, at, NEWLINE)
        own = np.searchsorted(words.start, np.append(lines.start, len(data)))
        size = np.diff(own)
        normal = run_hashes(folded, own)
        raw = exact.spans(lines.start, lines.end)

        repeated, twice = np.zeros(piece.num_rows, np.int64), np.zeros(piece.num_rows, np.int64)
        begins = windows(words.first, WINDOW)
        hashes = sequence_hash(spelled, begins, WINDOW)
        of_window = np.searchsorted(begins, words.first)
        for row in range(piece.num_rows):
            a, b = lines.first[row], lines.first[row + 1]
            worded = raw[a:b][size[a:b] > 0]
            repeated[row] = len(worded) - len(np.unique(worded))
            a, b = of_window[row], of_window[row + 1]
            if b - a > 1:
                _, inverse, count = np.unique(hashes[a:b], return_inverse=True, return_counts=True)
                found = np.flatnonzero(count[inverse] > 1)
                if len(found):
                    cover = np.zeros(b - a + WINDOW, np.int64)
                    cover[found] += 1
                    cover[found + WINDOW] -= 1
                    twice[row] = np.count_nonzero(np.cumsum(cover))
        ends = np.diff(lines.first)
        yield pa.RecordBatch.from_arrays([
            piece.column("id"), piece.column("host"),
            pa.array(exact.spans(at[:-1], at[1:]).view(np.int64)),
            pa.array(np.diff(words.first)), pa.array(_sums(letters, at)),
            pa.array(_sums(SYMBOLS[data], at)), pa.array(repeated), pa.array(twice),
            as_lists(normal.view(np.int64), ends, pa.int64()),
            as_lists(size.astype(np.int32), ends, pa.int32())],
            ["id", "host", "digest", "n_words", "word_chars", "n_symbols", "n_dup_lines",
             "n_repeat_words", "lines", "line_words"])


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    host_column: str = "source", max_documents: int = 20, min_words: int = 20,
                    max_repeated: float = 0.3, min_left: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: counts, ``removed_lines``, ``words_left`` and ``kept``.

    ``removed_lines`` holds the numbers (from 0, blank lines not counted) of
    the lines that occur in more than ``max_documents`` documents of the
    document's host; ``without_lines`` applies them. Rows with equal id and
    text are one document. A document is kept if it
    has ``min_words`` words, at most the share ``max_repeated`` of them in
    repeated eight-word windows, and, without the removed lines, still
    ``min_words`` words and the share ``min_left`` of its words. A null text
    is empty and so rejected; documents without a host form one group.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    picked = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                         F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"))
    profiles = save(picked.mapInArrow(_profile_batches, PROFILE.format(id=kind)), "line-profiles")
    # Equal texts have equal lines, so lines are spread out once per text and weighted by its documents.
    copies = (profiles.select("host", "digest", "id").distinct()
              .groupBy("host", "digest").agg(F.count(F.lit(1)).alias("documents")))
    texts = (profiles.groupBy("host", "digest")
             .agg(F.first("lines").alias("lines"), F.first("line_words").alias("line_words"))
             .join(copies, ["host", "digest"]))
    lines = (texts.select("host", "digest", "documents", F.posexplode(F.arrays_zip("lines", "line_words")))
             .select("host", "digest", "documents", "pos", "col.*").where(F.col("line_words") > 0))
    frequent = (lines.groupBy("host", "lines", "digest").agg(F.max("documents").alias("documents"))
                .groupBy("host", "lines").agg(F.sum("documents").alias("documents"))
                .where(F.col("documents") > max_documents).select("host", "lines"))
    removed = (lines.join(frequent, ["host", "lines"])
               .groupBy("host", "digest").agg(F.sort_array(F.collect_list("pos")).alias("removed_lines"),
                                              F.sum("line_words").alias("removed_words")))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > round(100 * max_repeated) * F.col("n_words")))
    return (profiles.drop("lines", "line_words").join(removed, ["host", "digest"], "left")
            .select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"),
                    (~failed & (left >= min_words) & (left >= min_left * F.col("n_words"))).alias("kept"),
                    left.alias("words_left"),
                    F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")))


def without_lines(text, removed_lines):
    """The text without the lines of those numbers, as a column."""
    filled = F.filter(F.split(F.col(text), "\n"), lambda line: line != "")
    return F.array_join(F.filter(filled, lambda _, k: ~F.array_contains(F.col(removed_lines), k)), "\n")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on all documents."""
    return judge_documents(documents(spark, folder))
