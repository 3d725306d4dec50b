"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its shingles, runs of a few words. Instead of hashing it
separately for every table, two small collections of bands are computed, and
each table's key pairs a band of the first with one of the second: 12 + 12
bands give 144 tables, and a link at the threshold is missed by all of them with
a probability of 0.00002 at 85% and 0.0004 at 80%. Documents that share a key are candidates, and each link
is confirmed on the full sets.

Large groups of near copies would give a quadratic number of pairs, so the
work goes by components instead of pairs. Equal sets are one node from the
start. In every group that shares a key, each node is first compared with the
group's most typical one; nodes that this leaves apart are then compared with
every other that can still be similar. See ``link_groups``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.bitmaps import in_bitmap, share_bitmap
from runledger.llm.components import connected_components, join_components
from runledger.llm.storage import documents, save
from runledger.llm.words import (LOWER, STEP, Hasher, as_lists, constants, find_words, mix, pieces,
                                 run_hashes, sequence_hash, text_bytes, windows)

BANDS = 12         # in each of the two collections
BAND_HASHES = 3
#: Groups up to this size are compared pair by pair where nodes are still apart.
SMALL_GROUP = 16
#: Shingles are counted on so many places to tell the rare ones.
COUNT_PLACES = 1 << 20
MULTIPLY = constants(2 * BANDS * BAND_HASHES, 11)
SALT = constants(2 * BANDS * BAND_HASHES, 12)


def shingle_sets(piece: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, end to end, and their number.

    A text of fewer words than ``width`` is one shingle, one without words none.
    """
    data, at = text_bytes(piece.column("text"))
    found = find_words(data, at)
    words = Hasher(LOWER[data]).spans(found.start, found.end)
    sizes = np.diff(found.first)
    begins = windows(found.first, width)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    whole = run_hashes(words, found.first)[short] if len(short) else np.zeros(0, np.uint64)
    shingles = np.concatenate([sequence_hash(words, begins, width), whole])
    owner = np.concatenate([np.searchsorted(found.first, begins, side="right") - 1, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=piece.num_rows)


def set_hashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each set; empty sets get 0."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)), 0)


def _sketch_batches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shingles, sizes = shingle_sets(piece, width)
            filled = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[filled]
            bands = np.zeros((2 * BANDS, filled.sum()), np.uint64)
            for k in range(2 * BANDS * BAND_HASHES if len(starts) else 0):
                lowest = np.minimum.reduceat((shingles ^ SALT[k]) * MULTIPLY[k], starts)
                bands[k // BAND_HASHES] += mix(lowest) * STEP[k % BAND_HASHES]
            bands = mix(bands + np.arange(2 * BANDS, dtype=np.uint64)[:, None])
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(sizes), pa.array(set_hashes(shingles, sizes).view(np.int64)),
                 as_lists(bands.T.ravel().view(np.int64), 2 * BANDS * filled, pa.int64())],
                ["id", "n_shingles", "node", "bands"])
    return sketch


def _set_batches(width: int, wanted):
    """The full sets of the wanted nodes, once per task."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for piece in pieces(batches, "text"):
            shingles, sizes = shingle_sets(piece, width)
            nodes = set_hashes(shingles, sizes)
            ends = np.cumsum(sizes)
            rows = []
            for row in in_bitmap(wanted, nodes).tolist():
                if sizes[row] and int(nodes[row]) not in given:
                    given.add(int(nodes[row]))
                    rows.append(row)
            if rows:
                values = np.concatenate([shingles[ends[r] - sizes[r]:ends[r]] for r in rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[rows].view(np.int64)),
                     as_lists(values.view(np.int64), sizes[rows], pa.int64())], ["node", "shingles"])
    return collect


def table_keys(sketches: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``weight`` for every table key that nodes may share.

    Two nodes share a key only if they share both of its bands, so bands that
    occur once are dropped before they are paired. The weight, how many nodes
    share a node's bands, is highest for the most typical one of a family.
    """
    bands = sketches.select("node", F.posexplode("bands").alias("place", "band")).distinct()
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    by_node = (bands.join(shared, "band").groupBy("node")
               .agg(F.collect_list(F.when(F.col("place") < BANDS, F.col("band"))).alias("first"),
                    F.collect_list(F.when(F.col("place") >= BANDS, F.col("band"))).alias("second"),
                    F.sum("size").alias("weight")))
    return (by_node.select("node", "weight", "second", F.explode("first").alias("first"))
            .select("node", "weight", "first", F.explode("second").alias("second"))
            .select(F.xxhash64("first", "second").alias("key"), "node", "weight"))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets have the similarity."""
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .where(100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b"))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall on each place of a table of fixed size."""
    count = np.zeros(COUNT_PLACES, np.int64)
    for batch in batches:
        shingles = batch.column("shingles").flatten().to_numpy().view(np.uint64)
        np.add.at(count, shingles % np.uint64(COUNT_PLACES), 1)
    used = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used])], ["place", "n"])


def _rarest_batches(counts, percent: int):
    """Each set's rarest shingles, as many as a similar set cannot all lack, with their rank in it."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            shingles = lists.flatten().to_numpy().view(np.uint64)
            sizes = lists.value_lengths().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((shingles, counts.value[shingles % np.uint64(COUNT_PLACES)], owner))
            rank = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = np.flatnonzero(rank <= (sizes - -(-percent * sizes // 100))[owner])
            rows = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(rows) for name in ("node", "component", "outside")),
                 pa.array(sizes[owner[kept]]), pa.array(rank[kept]), pa.array(shingles[order][kept].view(np.int64))],
                ["node", "component", "outside", "size", "rank", "shingle"])
    return pick


def possible_links(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (``a``, ``b``) of different components that can have the similarity, one of them ``outside``.

    In any common order of the shingles, two similar sets share one of the
    first few, and enough follow it in both. With the rarest first, few other
    pairs do, so nothing is left out and yet most pairs are never formed.
    """
    spark = nodes.sparkSession
    chosen = save(nodes.join(sets, "node"), "outside-sets")
    found = (chosen.select("shingles").mapInArrow(_count_shingles, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(COUNT_PLACES, np.int64)
    counts[found["place"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    rarest = save(chosen.mapInArrow(
        _rarest_batches(spark.sparkContext.broadcast(counts), percent),
        "node long, component long, outside boolean, size long, rank long, shingle long"), "rarest-shingles")
    left, right = rarest.where("outside").alias("x"), rarest.alias("y")
    enough = F.expr(f"{100 + percent} * least(x.size - x.rank, y.size - y.rank) >= {percent} * (x.size + y.size)")
    once = F.expr("x.component != y.component AND (x.node < y.node OR NOT y.outside)")
    return (left.join(right, (F.col("x.shingle") == F.col("y.shingle")) & once & enough)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def link_groups(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all linked nodes.

    First every node is compared with the heaviest node of each of its
    groups. From then on only nodes in different components matter: groups of
    up to ``SMALL_GROUP`` nodes are compared pair by pair. Larger groups with
    the same heaviest node form a family; the nodes still outside its main
    component are compared with every node of a family that can be similar.
    """
    hub = F.max_by("node", F.struct("weight", "node"))
    groups = keys.groupBy("key").agg(F.count("*").alias("size"), hub.alias("hub")).where("size > 1")
    members = save(keys.join(groups, "key"), "key-groups")
    pairs = members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    found = connected_components(confirm(pairs, sets, percent))

    component = F.coalesce("component", "node").alias("component")
    small = (members.where(F.col("size") <= SMALL_GROUP).join(found, "node", "left")
             .select("key", "node", component))
    other = small.select("key", F.col("node").alias("b"), F.col("component").alias("apart"))
    pairs = (small.join(other, "key").where("node < b AND component != apart")
             .select(F.col("node").alias("a"), "b").distinct())
    found = join_components(found, save(confirm(pairs, sets, percent), "confirmed"))

    placed = (members.where(F.col("size") > SMALL_GROUP).select("hub", "node").distinct()
              .join(found, "node", "left").select("hub", "node", component))
    main = placed.where("node = hub").select("hub", F.col("component").alias("main"))
    placed = save(placed.join(main, "hub").withColumn("outside", F.col("component") != F.col("main")), "families")
    unsettled = placed.where("outside").select("hub").distinct()
    nodes = (placed.join(unsettled, "hub", "left_semi").groupBy("node", "component")
             .agg(F.max("outside").alias("outside")))
    more = save(confirm(possible_links(nodes, sets, percent), sets, percent), "confirmed")
    return join_components(found, more)


def find_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their sets of ``width``-word shingles (A-Z
    lower-cased) have at least ``percent`` % of their union in common;
    ``component_id`` is the lowest id reachable over links, and the document
    with that id is kept. A text without words, or null, is linked with
    nothing and kept. Rows with equal texts always share a component,
    whatever their ids; a component without any id has a null one and is kept.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sketches = save(texts.mapInArrow(_sketch_batches(width), f"id {kind}, n_shingles long, node long, "
                                     "bands array<long>"), "sketches")
    keys = save(table_keys(sketches.where("n_shingles > 0")), "table-keys")
    wanted = share_bitmap(keys.select("node").distinct())
    sets = save(texts.select("text").mapInArrow(_set_batches(width, wanted), "node long, shingles array<long>")
                .dropDuplicates(["node"]), "shingle-sets")
    found = link_groups(keys, sets, percent)
    nodes = (sketches.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("low"))
             .join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    placed = nodes.join(lowest, "component").select("node", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (sketches.select("id", "n_shingles", "node").join(placed, "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, component.isNull()).alias("kept")))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by three-word shingles at 85%."""
    return find_duplicates(documents(spark, folder), width=3, percent=85)
