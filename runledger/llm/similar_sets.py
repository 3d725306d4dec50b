"""Similar documents by a join on shared word shingles, filtered under several orders.

If all shingles are put into one order, whichever it is, two similar sets have
one of their first few shingles in common. Each order that puts rare shingles
first is a filter, and a pair is only compared in full if it passes all of
them. Nothing is missed: the filters follow from the similarity alone.

1. Documents with equal sets are one node. A node of which too many shingles
   occur nowhere else is left out; a fixed part of all shingles tells most of
   these.
2. The first order joins the nodes on their first shingles. The place of a
   shingle limits how large the other set can be, so the sizes are part of the
   key, and nodes that only have a common template do not meet.
3. The first shingles under the other orders must overlap too.
4. The remaining pairs are confirmed on the full sets.

Large groups of near copies would give a quadratic number of pairs, but only
the components are wanted: the nodes of a key are compared with its most
typical one first, and then only across components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.bitmaps import in_bitmap, share_bitmap
from runledger.llm.components import connected_components, join_components
from runledger.llm.near_duplicates import confirm, set_hashes, shingle_sets
from runledger.llm.storage import documents, save
from runledger.llm.words import as_lists, pieces

#: Orders under which two sets must share one of their first shingles.
ORDERS = 3
#: One in so many shingles, picked by hash, is counted over all documents.
COUNTED = 5
#: Sets whose sizes differ by less than this factor have one size class or neighbouring ones.
SIZE_STEP = 1.025
#: Each set has so many times 64 bits that tell how far two sets differ at least.
PARITY_WORDS = 8
PARITIES = [f"parity_{k}" for k in range(PARITY_WORDS)]


def _set_batches(width: int):
    """Size and hash of every text's set, and those of its shingles that are counted."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shingles, sizes = shingle_sets(piece, width)
            counted = (shingles >> np.uint64(32)) % np.uint64(COUNTED) == 0
            owner = np.repeat(np.arange(len(sizes)), sizes)[counted]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(sizes), pa.array(set_hashes(shingles, sizes).view(np.int64)),
                 as_lists(shingles[counted].view(np.int64), np.bincount(owner, minlength=len(sizes)), pa.int64())],
                ["id", "n_shingles", "node", "counted"])
    return read


def parities(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, a row of words whose bits tell if an odd number of its shingles falls on them.

    A shingle that only one of two sets has changes one bit, so the sets
    differ by at least as many shingles as their words do by bits.
    """
    bits = 64 * PARITY_WORDS
    place = np.repeat(np.arange(len(sizes)), sizes) * bits + (shingles % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=len(sizes) * bits).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.int64).reshape(len(sizes), PARITY_WORDS)


def _wanted_batches(width: int, wanted):
    """The full sets of the wanted nodes, once per task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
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
                parity = parities(values, sizes[rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[rows].view(np.int64)), as_lists(values.view(np.int64), sizes[rows], pa.int64()),
                     *[pa.array(word) for word in parity.T]], ["node", "shingles", *PARITIES])
    return read


def spare(size: Column, percent: int) -> Column:
    """How many shingles of a set may be missing from a similar one."""
    return F.floor(size * (100 - percent) / F.lit(100))


def linkable_nodes(sketches: DataFrame, percent: int) -> DataFrame:
    """Nodes that do not have too many shingles of their own to be similar to another."""
    shingles = sketches.select("node", F.explode("counted").alias("shingle"))
    own = (shingles.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other"))
           .where("node = other").groupBy("node").agg(F.count("*").alias("own")))
    nodes = sketches.where("n_shingles > 0").groupBy("node").agg(F.first("n_shingles").alias("size"))
    return (nodes.join(own, "node", "left")
            .where(F.coalesce("own", F.lit(0)) <= spare(F.col("size"), percent)).select("node"))


def first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Per node its ``size``, ``weight``, ``own`` and the list ``order_k`` of its first shingles for each order.

    Shingles that only one node has come first in every order. They cannot be
    shared, so they are only counted (``own``) and take up places. Nodes for
    which none is left are dropped. The orders differ within classes of about
    equal frequency. The weight is highest for the most typical node of a family.
    """
    shingles = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    rarity = F.floor(F.log2("n")).cast("int").alias("rarity")
    by_node = (shingles.join(shared, "shingle").groupBy("node", "size")
               .agg(F.collect_list(F.struct(rarity, "shingle")).alias("shared"), F.sum("n").alias("weight"))
               .withColumn("own", F.col("size") - F.size("shared"))
               .withColumn("left", (spare(F.col("size"), percent) + 1 - F.col("own")).cast("int"))
               .where("left > 0"))

    def first(order: int) -> Column:
        ranked = F.sort_array(F.transform("shared", lambda s: F.struct(
            s["rarity"], F.xxhash64(s["shingle"], F.lit(order)).alias("turn"), s["shingle"])))
        return F.transform(F.slice(ranked, F.lit(1), F.col("left")), lambda s: s["shingle"]).alias(f"order_{order}")

    return (by_node.select("node", "size", "weight", "own", *[first(k) for k in range(ORDERS)])
            .join(sets.drop("shingles"), "node"))


def size_class(size: Column) -> Column:
    return F.floor(F.log(F.greatest(size, F.lit(1))) / float(np.log(SIZE_STEP)))


def join_keys(nodes: DataFrame, percent: int) -> DataFrame:
    """``key``, ``node`` and ``weight``: similar nodes have the key of their first common shingle in common.

    What stands before that shingle is missing from the other set, which
    limits the other's size. The key holds the classes of both sizes, so only
    nodes that allow each other's size meet.
    """
    placed = nodes.select("node", "weight", "size", "own", F.posexplode("order_0").alias("place", "shingle"))
    rest = F.col("size") - F.col("own") - F.col("place")
    least = F.ceil(F.col("size") * percent / F.lit(100))
    most = F.floor(((100 + percent) * rest - percent * F.col("size")) / F.lit(percent))
    mine, other = size_class(F.col("size")), F.col("other")
    return (placed.where(most >= least)
            .withColumn("other", F.explode(F.sequence(size_class(least), size_class(most))))
            .select(F.xxhash64("shingle", F.least(mine, other), F.greatest(mine, other)).alias("key"),
                    "node", "weight"))


def pass_all_orders(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that share one of their first shingles under the other orders as well."""
    names = [f"order_{k}" for k in range(1, ORDERS)]
    left = nodes.select(F.col("node").alias("a"), *[F.col(name).alias(f"a_{name}") for name in names])
    right = nodes.select(F.col("node").alias("b"), *[F.col(name).alias(f"b_{name}") for name in names])
    joined = pairs.join(left, "a").join(right, "b")
    for name in names:
        joined = joined.where(F.arrays_overlap(f"a_{name}", f"b_{name}"))
    return joined.select("a", "b")


def pairs_across(members: DataFrame, nodes: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) with a common key whose components differ and whose sets may be similar.

    A key's nodes that are in the component of its most typical node need not
    be compared with each other, only with those outside. The number of
    shingles by which two similar sets may differ follows from their sizes, and
    pairs whose parities differ by more are dropped within the join.
    """
    placed = (members.join(found, "node", "left")
              .select("key", "node", "hub", F.coalesce("component", "node").alias("component")))
    main = placed.where("node = hub").select("key", F.col("component").alias("main"))
    placed = save(placed.join(main, "key").withColumn("outside", F.col("component") != F.col("main")), "placed")
    unsettled = placed.where("outside").select("key").distinct()
    open_keys = (placed.join(unsettled, "key", "left_semi").select("key", "node", "component", "outside")
                 .join(nodes.select("node", "size", *PARITIES), "node"))
    x, y = open_keys.where("outside").alias("x"), open_keys.alias("y")
    differ = " + ".join(f"bit_count(x.{name} ^ y.{name})" for name in PARITIES)
    sizes = "(x.size + y.size)"
    return (x.join(y, F.expr(f"x.key = y.key AND x.component != y.component AND (x.node < y.node OR NOT y.outside) "
                             f"AND {100 + percent} * ({sizes} - ({differ})) >= {2 * percent} * {sizes}"))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def link_nodes(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all nodes that are similar to another."""
    nodes = save(first_shingles(sets, percent), "first-shingles")
    keys = save(join_keys(nodes, percent), "shingle-keys")
    groups = (keys.groupBy("key").agg(F.count("*").alias("members"), F.max_by("node", F.struct("weight", "node"))
                                      .alias("hub")).where("members > 1"))
    members = save(keys.select("key", "node").join(groups.select("key", "hub"), "key"), "key-members")
    pairs = members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    found = connected_components(confirm(pass_all_orders(pairs, nodes), sets, percent))
    others = save(pairs_across(members, nodes, found, percent), "other-pairs")
    return join_components(found, save(confirm(pass_all_orders(others, nodes), sets, percent), "confirmed"))


def link_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets of ``width``-word shingles (A-Z
    lower-cased) have at least ``percent`` % of their union in common;
    ``component_id`` is the lowest id reachable over links. A text with fewer
    words is one shingle; one without words, or null, is linked with nothing.
    Repeated rows and equal texts share a component, whatever their ids; a
    component without any id has a null one. Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sketches = save(texts.mapInArrow(_set_batches(width), f"id {kind}, n_shingles long, node long, "
                                     "counted array<long>"), "set-sketches")
    wanted = share_bitmap(linkable_nodes(sketches, percent))
    parity = ", ".join(f"{name} long" for name in PARITIES)
    sets = save(texts.select("text")
                .mapInArrow(_wanted_batches(width, wanted), f"node long, shingles array<long>, {parity}")
                .dropDuplicates(["node"]), "linkable-sets")
    found = link_nodes(sets, percent)
    nodes = (sketches.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("low"))
             .join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    placed = nodes.join(lowest, "component").select("node", "component_id")
    return (sketches.select("id", "n_shingles", "node").join(placed, "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
                    .alias("component_id")))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 90% of their three-word shingles."""
    return link_similar(documents(spark, folder), width=3, percent=90)
