"""Toxic passages by maximum-scoring segments over token log-odds.

Every word gets the log-odds of being written in a toxic rather than a clean
document, estimated with an informative Dirichlet prior (the pooled counts of
both), from the word itself or from its beginning, so that inflected and
unseen forms count too. A linear-time scan finds every maximal segment of
positive total score. Its score is set against what clean text of that length
yields by chance (the extreme-value statistics of segment scores), and the
surplus of all significant segments becomes the document's probability.

The weights come from a bounded sample of labelled documents; scoring reads
every word of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import documents
from runledger.llm.words import (LOWER, PUNCTUATION, Hasher, Words, as_lists, find_words, pieces,
                                 text_bytes)
from runledger.sources.tables import table_path

#: Labelled documents that the weights are fitted on, at most.
TRAINING_ROWS = 20_000
#: Units of text that the model keeps, at most, those with the clearest evidence first.
MODEL_UNITS = 200_000
TOXIC_FROM = 0.3
PREFIXES = (2, 3, 4, 5, 6, 8)
#: Weight of the pooled counts, as a share of the training documents.
PRIOR_SHARE = 0.07
MIN_Z = 3.0
MIN_LOG_ODDS = 2.0
DRIFT = 0.5


class Model(NamedTuple):
    units: np.ndarray    # sorted hashes of words and word beginnings
    scores: np.ndarray   # their log-odds
    decay: float         # of the chance that clean text yields a segment of a score
    weights: np.ndarray  # intercept and slope of the final probability


def _units(piece: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Words of a piece, and for each its own hash and those of its beginnings (0: none)."""
    data, at = text_bytes(piece.column("text"))
    words = find_words(data, at, PUNCTUATION)
    hasher = Hasher(LOWER[data])
    units = [hasher.spans(words.start, words.end)]
    for length in PREFIXES:
        longer = words.end - words.start > length
        begin = np.zeros(len(words.start), np.uint64)
        begin[longer] = hasher.spans(words.start[longer], words.start[longer] + length)
        units.append(begin)
    return words, np.stack(units)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of either label hold each unit."""
    for piece in pieces(batches, "text"):
        words, units = _units(piece)
        toxic = piece.column("toxic").to_numpy(zero_copy_only=False)
        found = [np.unique(units[:, a:b]) for a, b in zip(words.first, words.first[1:])]
        for label in (0, 1):
            own = [u for u, t in zip(found, toxic) if t == label]
            if own:
                unit, count = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unit.view(np.int64)), pa.array(count * (1 - label)),
                     pa.array(count * label)], ["unit", "clean", "toxic"])


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments of positive total: (begin, end, total), in linear time.

    Candidates are kept with the running totals before and after them; a new
    one joins the latest earlier candidate that begins lower and ends lower.
    """
    found: list[list] = []
    links: list[int] = []
    positive = np.flatnonzero(scores > 0)
    total = np.concatenate([[0.0], np.cumsum(scores)])
    for k in positive.tolist():
        new = [k, k + 1, total[k], total[k + 1]]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = links[j]
            if j < 0 or found[j][3] >= new[3]:
                found.append(new)
                links.append(j)
                break
            new = [found[j][0], new[1], found[j][2], new[3]]
            del found[j:], links[j:]
    return [(a, b, high - low) for a, b, low, high in found]


def word_scores(units: np.ndarray, model: Model) -> np.ndarray:
    """The strongest log-odds among a word's units, less the drift."""
    best = np.zeros(units.shape[1])
    if len(model.units):
        for row in units:
            at = np.minimum(np.searchsorted(model.units, row), len(model.units) - 1)
            np.maximum(best, np.where(model.units[at] == row, model.scores[at], 0), out=best)
    return best - DRIFT


def _segment_batches(model: Model):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words, units = _units(piece)
            scores = word_scores(units, model)
            evidence, sizes, spans = [], [], []
            for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
                significant = []
                for begin, end, total in maximal_segments(scores[a:b]):
                    surplus = model.decay * total - np.log(b - a)
                    if surplus > 0:
                        significant.append((begin, end, surplus))
                evidence.append(sum(s[2] for s in significant))
                sizes.append(len(significant))
                spans.extend(significant)
            kind = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("surplus", pa.float64())])
            columns = list(zip(*spans)) or [[], [], []]
            values = pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))
            evidence = np.array(evidence, float)
            chance = model.weights[0] + model.weights[1] * np.log1p(evidence)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(1 / (1 + np.exp(-chance))), pa.array(evidence),
                 as_lists(values, np.array(sizes, np.int64), kind)],
                ["id", "score", "evidence", "passages"])
    return find


def find_passages(docs: DataFrame, model: Model, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Id, ``score`` (0 to 1), ``evidence`` and ``passages`` of every row's whole text.

    ``passages`` are the significant segments as word positions, each with
    its surplus over chance. Null and empty texts have none and get the
    lowest score.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    picked = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return picked.mapInArrow(
        _segment_batches(model), f"id {kind}, score double, evidence double, "
        "passages array<struct<begin: int, end: int, surplus: double>>").withColumnRenamed("id", id_column)


def without_toxic(docs: DataFrame, model: Model, limit: float = TOXIC_FROM, text_column: str = "text"
                  ) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``; null texts count as empty."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _segment_batches(model)
        for piece in pieces(batches, text_column):
            texts = pa.RecordBatch.from_arrays([piece.column(text_column)] * 2, ["id", "text"])
            scores = next(score(iter([texts]))).column("score").to_numpy()
            yield piece.filter(pa.array(scores < limit))
    return docs.mapInArrow(select, docs.schema)


def _log_odds(clean: np.ndarray, toxic: np.ndarray, n_clean: float, n_toxic: float
              ) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds ratio under the pooled prior, and how many deviations it lies from 0."""
    prior, whole = PRIOR_SHARE * (clean + toxic), PRIOR_SHARE * (n_clean + n_toxic)
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (n_toxic + whole - a).clip(1)) - np.log(b / (n_clean + whole - b).clip(1))
    return odds, odds / np.sqrt(1 / a + 1 / b)


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The root of sum(share * exp(decay * score)) = 1, for scores negative on average."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = ((middle, high) if np.sum(share * np.exp(middle * scores)) < 1 else (low, middle))
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slope of a lightly regularised logistic regression."""
    design, weights = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (y - p) - 0.01 * weights
        weights += np.linalg.solve((design.T * (p * (1 - p))) @ design + 0.01 * np.eye(2), slope)
    return np.array([weights[0], max(weights[1], 0.0)])


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", rows: int = TRAINING_ROWS, max_units: int = MODEL_UNITS) -> Model:
    """Fit the model on at most ``rows`` labelled documents, picked by a hash of their id.

    The ids of the sample are broadcast (``rows`` bounds them); the driver
    receives at most ``max_units`` weights and one number per sample row.
    Without labels of both kinds, every text gets the same score.
    """
    sample = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .groupBy(id_column).agg(F.max(label_column).cast("int").alias("toxic"))
              .orderBy(F.xxhash64(id_column), id_column).limit(rows))
    picked = (docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("text"))
              .join(F.broadcast(sample), id_column).select(F.col(id_column).alias("id"), "text", "toxic"))
    n_toxic, n_clean = picked.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    empty = Model(np.zeros(0, np.uint64), np.zeros(0), 1.0, np.array([-4.0, 0.0]))
    if not n_toxic or not n_clean:
        return empty
    counts = (picked.select("text", "toxic").mapInArrow(_count_batches, "unit long, clean long, toxic long")
              .groupBy("unit").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where("unit != 0 AND toxic >= 3 AND toxic * {0} > clean * {1}".format(n_clean, n_toxic))
              .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "unit").limit(max_units).toPandas())
    clean, toxic = counts["clean"].to_numpy(float), counts["toxic"].to_numpy(float)
    odds, z = _log_odds(clean, toxic, n_clean, n_toxic)
    good = (z >= MIN_Z) & (odds >= MIN_LOG_ODDS)
    units, odds, clean = counts["unit"].to_numpy().view(np.uint64)[good], odds[good], clean[good]
    if not len(units):
        return empty
    order = np.argsort(units)
    share = (clean + 0.5) / (100.0 * n_clean)
    decay = _decay(np.append(odds - DRIFT, -DRIFT), np.append(share, max(1 - share.sum(), 0.5)))
    model = Model(units[order], odds[order], decay, np.array([-4.0, 1.0]))
    fitted = (find_passages(picked, model, "id").select("id", "evidence")
              .join(F.broadcast(sample.withColumnRenamed(id_column, "id")), "id")
              .select("evidence", "toxic").limit(2 * rows).toPandas())
    return model._replace(weights=_logistic(np.log1p(fitted["evidence"].to_numpy(float)),
                                            fitted["toxic"].to_numpy(float)))


def held_out(id_column: str) -> Column:
    """Whether a document's label is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def load_model(spark: SparkSession, folder: str) -> Model:
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "toxic")
    return train(documents(spark, folder), labels.where(~held_out("doc_id")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents."""
    scored = find_passages(documents(spark, folder), load_model(spark, folder))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")
