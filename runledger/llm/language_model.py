"""Language-model scores from a Bloom filter of quantised n-gram counts.

The counts of words and of pairs of words are quantised on a logarithmic
scale; a gram of level q enters the filter q times, once with each level, so
its count is read back by probing level after level until one is absent. The
filter is built in segments, each by the task that holds its grams, and is
broadcast to the workers that score the texts. Errors are one-sided: a count
is never too low, and too high by a level with the small probability of a
false positive.

The filter takes one byte per training token up to ``MAX_FILTER_BYTES``, the
bound of what is broadcast. Each segment takes its most frequent grams first;
those that do not fit go to a table, in which a join looks up what the filter
does not know, so no count is lost however large the corpus is.

Beside the model's score, every text gets an exact add-one-half unigram score.
The most frequent words (a bounded table) are looked up in the tasks, all
others meet the full table of counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import documents, save
from runledger.llm.words import (LOWER, Hasher, as_lists, constants, find_words, mix, pieces,
                                 sequence_hash, text_bytes)

SEGMENT_BYTES = 1 << 18
MAX_FILTER_BYTES = 256 << 20
PROBES = 4
LEVEL_BASE = 1.6
FREQUENT_WORDS = 1 << 18
#: Candidate weights of the word distribution against the pair counts.
PRIORS = np.array([10.0, 30.0, 100.0, 300.0, 1e3, 3e3, 1e4, 1e5, 1e6])
END = constants(1, 7)
LEVEL_SALT = constants(64, 8)


class Tokens(NamedTuple):
    words: np.ndarray  # hashes of the words of all texts, each text closed by END
    pairs: np.ndarray  # hashes of each token with the one before it (END before the first)
    before: np.ndarray
    first: np.ndarray  # index of each text's first token, then the number of tokens


def _tokens(piece: pa.RecordBatch) -> Tokens:
    data, at = text_bytes(piece.column("text"))
    found = find_words(data, at)
    hashes = Hasher(LOWER[data]).spans(found.start, found.end)
    words = np.insert(hashes, found.first[1:], END)
    first = found.first + np.arange(len(found.first))
    before = np.concatenate([END, words])
    return Tokens(words, sequence_hash(before, np.arange(len(words)), 2), before[:-1], first)


def _count_batches(segments: int | None):
    """Counts per piece: of words, or of pairs with their segment."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 4 << 20):
            tokens = _tokens(piece)
            grams = tokens.words if segments is None else tokens.pairs
            gram, n = np.unique(grams, return_counts=True)
            columns = [pa.array(gram.view(np.int64)), pa.array(n)]
            if segments is None:
                yield pa.RecordBatch.from_arrays(columns, ["gram", "n"])
            else:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_segment(gram, segments)), *columns], ["segment", "gram", "n"])
    return count


def _segment(gram: np.ndarray, segments: int) -> np.ndarray:
    return ((gram >> np.uint64(32)) % np.uint64(segments)).astype(np.int32)


def _levels(count: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(count) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


#: The count that each level stands for: the middle of what is quantised to it.
LEVEL_COUNT = np.array([0.0] + [max(1.0, (np.ceil(LEVEL_BASE ** k) + np.ceil(LEVEL_BASE ** (k + 1)) - 1) / 2)
                                for k in range(60)])


def _bits(gram: np.ndarray, level: np.ndarray) -> Iterator[np.ndarray]:
    """The bit positions of (gram, level) within its segment."""
    mixed = mix(gram ^ LEVEL_SALT[level])
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield ((mixed + np.uint64(k) * step) % np.uint64(8 * SEGMENT_BYTES)).astype(np.int64)


def _fill_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the segments of a partition; rows come by segment, highest counts first.

    Grams that do not fit are given in lists beside the segments.
    """
    capacity = int(8 * SEGMENT_BYTES * np.log(2) / PROBES)
    names = ["segment", "bits", "grams", "levels"]
    current, bits, used = -1, np.zeros(0, bool), 0

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([current], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary()),
             pa.array([None], pa.list_(pa.int64())), pa.array([None], pa.list_(pa.int32()))], names)

    for batch in batches:
        segment = batch.column("segment").to_numpy()
        gram = batch.column("gram").to_numpy().view(np.uint64)
        level = _levels(batch.column("n").to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(segment)) + 1).tolist(), len(segment)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if segment[a] != current:
                if current >= 0:
                    yield finished()
                current, bits, used = int(segment[a]), np.zeros(8 * SEGMENT_BYTES, bool), 0
            filled = used + np.cumsum(level[a:b])
            end, b = b, a + int(np.searchsorted(filled, capacity, side="right"))
            if b < end:
                one = np.array([end - b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([current], pa.int32()), pa.array([None], pa.binary()),
                     as_lists(gram[b:end].view(np.int64), one, pa.int64()),
                     as_lists(level[b:end].astype(np.int32), one, pa.int32())], names)
            if b > a:
                used = int(filled[b - a - 1])
                repeated = np.repeat(gram[a:b], level[a:b])
                begin = np.cumsum(level[a:b]) - level[a:b]
                each = np.arange(len(repeated)) - np.repeat(begin, level[a:b]) + 1
                for position in _bits(repeated, each):
                    bits[position] = True
    if current >= 0:
        yield finished()


class Model(NamedTuple):
    filter: object          # broadcast bytes of all segments end to end
    segments: int
    words: np.ndarray       # the most frequent words, sorted, and their exact counts
    counts: np.ndarray
    tokens: int             # training tokens
    distinct: int           # distinct training tokens
    discount: float         # taken from every known word's count for the unknown ones
    left_level: int         # highest level of a gram that did not fit into the filter (0: all fitted)


class Found(NamedTuple):
    grams: np.ndarray   # sorted grams from the table of those that did not fit, and their levels
    levels: np.ndarray


def probe(model: Model, bits: np.ndarray, gram: np.ndarray, more: Found | None = None) -> np.ndarray:
    """The level of each gram as the filter, or else ``more``, knows it (0: absent)."""
    unique, inverse = np.unique(gram, return_inverse=True)
    offset = _segment(unique, model.segments).astype(np.int64) * SEGMENT_BYTES
    level = np.zeros(len(unique), np.int64)
    alive = np.arange(len(unique))
    for k in range(1, len(LEVEL_COUNT)):
        alive = _surviving(bits, unique, offset, alive, k)
        if not len(alive):
            break
        level[alive] = k
    if more is not None and len(more.grams):
        at = np.minimum(np.searchsorted(more.grams, unique), len(more.grams) - 1)
        level = np.where(more.grams[at] == unique, np.maximum(level, more.levels[at]), level)
    return level[inverse]


def _surviving(bits: np.ndarray, gram: np.ndarray, offset: np.ndarray, alive: np.ndarray, level: int
               ) -> np.ndarray:
    """Those of ``alive`` that have every bit of a level."""
    found = np.ones(len(alive), bool)
    for position in _bits(gram[alive], np.full(len(alive), level)):
        byte = bits[offset[alive] + (position >> 3)]
        found &= (byte >> (7 - (position & 7)).astype(np.uint8)) & 1 > 0
    return alive[found]


def _frequent(model: Model, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are in the table of frequent words, and their counts (else 0)."""
    if not len(model.words):
        return np.zeros(len(words), bool), np.zeros(len(words))
    at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
    known = model.words[at] == words
    return known, np.where(known, model.counts[at], 0)


class Counts(NamedTuple):
    word: np.ndarray    # of each token, of the one before it, and of both as a pair
    before: np.ndarray
    pair: np.ndarray
    known: np.ndarray   # whether the token is a frequent word, and then its exact count
    exact: np.ndarray


def _look_up(model: Model, bits: np.ndarray, tokens: Tokens, more: Found | None) -> Counts:
    words = np.append(tokens.words, END)
    known, exact = _frequent(model, words)
    count = exact.copy()
    count[~known] = LEVEL_COUNT[probe(model, bits, words[~known], more)]
    before = np.concatenate([count[-1:], count[:-2]])
    before[tokens.first[:-1]] = count[-1]
    return Counts(count[:-1], before, LEVEL_COUNT[probe(model, bits, tokens.pairs, more)], known[:-1], exact[:-1])


def _totals(model: Model, counts: Counts, starts: np.ndarray, seen: int) -> np.ndarray:
    """Each text's sum of log10 P(token | the one before), one column for each of ``PRIORS``.

    The pair count is smoothed by the word distribution, in which all unknown
    words share what the discount takes from the known ones. ``seen`` is 1
    for texts that the counts contain: it takes their own share out again.
    """
    before = np.maximum(counts.before - seen, 0)
    own = np.maximum(counts.word - seen, 0)
    word = np.where(own > 0, np.maximum(own - model.discount, 0.1),
                    model.discount * model.distinct) / model.tokens
    pair = np.minimum(np.maximum(counts.pair - seen, 0), before)
    return np.stack([np.add.reduceat(np.log10((pair + prior * word) / (before + prior)), starts)
                     for prior in PRIORS], axis=1)


def _missing_batches(model: Model):
    """The grams of each text whose counts may be in the table of those that did not fit."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(model.filter.value, np.uint8)
        for piece in pieces(batches, "text"):
            tokens = _tokens(piece)
            rare = ~_frequent(model, tokens.words)[0]
            owner = np.repeat(np.arange(piece.num_rows), np.diff(tokens.first))
            gram, owner = np.append(tokens.pairs, tokens.words[rare]), np.append(owner, owner[rare])
            low = probe(model, bits, gram) <= model.left_level
            gram, owner = gram[low], owner[low]
            order = np.lexsort((gram, owner))
            gram, owner = gram[order], owner[order]
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
            yield pa.RecordBatch.from_arrays(
                [piece.column("text_key").take(pa.array(owner[new])), pa.array(gram[new].view(np.int64))],
                ["text_key", "gram"])
    return find


def _found(piece: pa.RecordBatch) -> Found:
    rows = piece.column("more").flatten()
    grams, at = np.unique(rows.field("gram").to_numpy(zero_copy_only=False).view(np.uint64), return_index=True)
    return Found(grams, rows.field("level").to_numpy(zero_copy_only=False)[at])


def _score_batches(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(model.filter.value, np.uint8)
        whole = np.log10(model.tokens + 0.5 * (model.distinct + 1))
        for piece in pieces(batches, "text"):
            tokens = _tokens(piece)
            counts = _look_up(model, bits, tokens, _found(piece) if model.left_level else None)
            starts, known = tokens.first[:-1], counts.known
            base = np.where(known, np.log10(counts.exact + 0.5) - whole, 0)
            rare = np.add.reduceat((~known).astype(np.int64), starts)
            size = np.diff(tokens.first)
            each = np.full(piece.num_rows, len(PRIORS))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("training"), pa.array(size), pa.array(size - rare),
                 pa.array(np.add.reduceat(base, starts)),
                 as_lists(_totals(model, counts, starts, 0).ravel(), each, pa.float64()),
                 as_lists(_totals(model, counts, starts, 1).ravel(), each, pa.float64()),
                 as_lists(tokens.words[~known].view(np.int64), rare, pa.int64())],
                ["id", "training", "n_tokens", "n_frequent", "frequent_score", "scores", "fits", "rare"])
    return score


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token (``gram``, a hash) occurs in the column ``text``."""
    return (texts.select("text").mapInArrow(_count_batches(None), "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def train(texts: DataFrame, counts: DataFrame) -> tuple[Model, DataFrame]:
    """The filter of the training ``texts`` and their word ``counts``, and the grams that did not fit.

    The driver receives the segments (``MAX_FILTER_BYTES`` at most) and the
    ``FREQUENT_WORDS`` most frequent words, and broadcasts both.
    """
    spark = texts.sparkSession
    tokens, distinct, once, twice = counts.agg(
        F.sum("n"), F.count("*"), F.count(F.when(F.col("n") == 1, 1)),
        F.count(F.when(F.col("n") == 2, 1))).first()
    tokens, distinct = tokens or 1, distinct or 0
    frequent = counts.orderBy(F.desc("n"), "gram").limit(FREQUENT_WORDS).toPandas()
    words = frequent["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    segments = -(-min(tokens, MAX_FILTER_BYTES) // SEGMENT_BYTES)
    parts = min(segments, max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1))
    segment = F.pmod(F.shiftrightunsigned("gram", 32), F.lit(segments)).cast("int").alias("segment")
    grams = (texts.select("text").mapInArrow(_count_batches(segments), "segment int, gram long, n long")
             .unionByName(counts.select(segment, "gram", "n"))
             .repartition(parts, "segment").groupBy("segment", "gram").agg(F.sum("n").alias("n"))
             .sortWithinPartitions("segment", F.desc("n")))
    filled = save(grams.mapInArrow(_fill_batches, "segment int, bits binary, grams array<long>, levels array<int>"),
                  "filter-segments")
    bits = bytearray(segments * SEGMENT_BYTES)
    for row in filled.where("bits IS NOT NULL").select("segment", "bits").toLocalIterator():
        bits[row[0] * SEGMENT_BYTES:(row[0] + 1) * SEGMENT_BYTES] = row[1]
    discount = once / (once + 2 * twice) if once else 0.5
    left = (filled.where("grams IS NOT NULL").select(F.explode(F.arrays_zip("grams", "levels")).alias("g"))
            .select(F.col("g.grams").alias("gram"), F.col("g.levels").alias("level")))
    highest = filled.agg(F.max(F.array_max("levels"))).first()[0] or 0
    return Model(spark.sparkContext.broadcast(bytes(bits)), segments, words[order],
                 frequent["n"].to_numpy(float)[order], tokens, max(distinct, 1), discount, highest), left


def with_left_grams(texts: DataFrame, model: Model, left: DataFrame) -> DataFrame:
    """``texts`` with ``more``, those of their grams that did not fit into the filter."""
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    found = (keyed.select("text_key", "text").mapInArrow(_missing_batches(model), "text_key long, gram long")
             .join(left, "gram").groupBy("text_key").agg(F.collect_set(F.struct("gram", "level")).alias("more")))
    return keyed.join(found, "text_key", "left").drop("text_key")


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Scores of every row's whole text, learnt from the rows where ``training`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in the training texts), ``train_tokens``, ``base_score`` (log10,
    unigrams with one half added) and ``score`` (log10, the model's). A null
    text is empty and consists of its end. Repeated rows are each scored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    learnt = texts.where("training").select("text")
    counts = save(count_words(learnt), "word-counts")
    model, left = train(learnt, counts)
    if model.left_level:
        texts = with_left_grams(texts, model, left)
    scored = save(texts.mapInArrow(
        _score_batches(model), f"id {kind}, training boolean, n_tokens long, n_frequent long, "
        "frequent_score double, scores array<double>, fits array<double>, rare array<long>").withColumn("row", F.monotonically_increasing_id()), "text-scores")
    fits = scored.where("training").agg(*(F.sum(F.col("fits")[k]) for k in range(len(PRIORS)))).first()
    best = len(PRIORS) - 1 if fits[0] is None else int(np.argmax(fits))
    whole = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    count = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("gram")).join(counts, "gram", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"),
                                F.sum(F.log10(count + 0.5) - whole).alias("rare_score")))
    return (scored.drop("rare").join(rare, "row", "left")
            .select(F.col("id").alias(id_column), "n_tokens",
                    (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
                    F.col("scores")[best].alias("score")))


def held_out(id_column: str) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents."""
    scored = score_texts(documents(spark, folder), ~held_out("doc_id"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
