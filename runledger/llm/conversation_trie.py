"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

Conversations are sorted by their turns and dealt out in ranges, so that a
beginning's conversations lie side by side. Only the beginnings that the last
conversation of a range shares with the first of the next one reach over a
border. They form the skeleton, which has at most one path for each border
and is sent to all tasks. A task finishes every other node of its range on
its own, in one pass over the sorted conversations. For nodes of the skeleton
it gives its part, and the parts add up.

Texts are only hashed; they are never shuffled. Conversations with the same
turns are one path, so a conversation that a large part of all others repeat
takes no more room than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.storage import save
from runledger.session import work_dir

#: Ids of equal conversations are joined into pieces, each for a range of so many ids.
PIECE_IDS = 1000
NO_IDS = hashlib.sha256(b"").hexdigest()
MASK = (1 << 64) - 1

NODE_FIELDS = ["key", "parent_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", "end_key"]
NODE_TYPE = ", ".join(f"{name} long" for name in NODE_FIELDS)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (hash of role and text) and ``chars`` (of the text) of each conversation.

    Turns are in the order of ``turn``, null first; equal ones are ordered by
    role and the text's beginning. A null role or text is an empty one. Rows
    without ``conv_id`` are in no conversation. Repeated rows are repeated turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, 16).alias("start"),
                    F.xxhash64(role, text).alias("hash"), F.length(text).cast("long").alias("chars"))
    listed = (turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
              .agg(F.sort_array(F.collect_list(turn)).alias("t")))
    return listed.select("conv_id", F.col("t.hash").alias("turns"), F.col("t.chars").alias("chars"))


def child_key(key: int, turn: int) -> int:
    """Tells a node by its parent's key and its last turn."""
    key = ((key ^ turn) * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & MASK
    return key ^ (key >> 29)


def signed(key: int) -> int:
    return key - (1 << 64) if key >> 63 else key


def common_length(a: list[int], b: list[int]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def skeleton(borders: list[tuple[int, list[int], list[int]]]) -> tuple[dict[int, int], set[int]]:
    """For each range, how many turns its first path shares with the range before, and all shared nodes.

    ``borders`` has the number, first and last path of every range that is not empty.
    """
    begun: dict[int, int] = {}
    shared: set[int] = set()
    ordered = sorted(borders)
    for (_, _, last), (number, first, _) in zip(ordered, ordered[1:]):
        begun[number] = common_length(last, first)
        key = 0
        shared.add(key)
        for turn in first[:begun[number]]:
            key = child_key(key, turn)
            shared.add(key)
    return begun, shared


class Node:
    """A beginning that the conversations read last have in common."""

    __slots__ = ("key", "turn", "chars", "low", "convs", "children", "leaves", "saved", "end", "is_new", "waiting")

    def __init__(self, key: int, turn: int, chars: int, is_new: bool):
        self.key, self.turn, self.chars, self.is_new = key, turn, chars, is_new
        self.low = self.end = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.waiting: list[list] = []


def _node_batches(plan):
    """The nodes of one range, whose paths arrive in order."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, shared = plan.value
        open_nodes: list[Node] = []
        done: list[list] = []

        def close() -> None:
            """Finish the deepest open node and add it to its parent."""
            node = open_nodes.pop()
            if not node.children and node.key not in shared:
                node.leaves = 1
            node.saved += (node.convs - node.is_new) * node.chars
            for row in node.waiting:
                row[4] = node.low
            done.extend(node.waiting)
            parent = open_nodes[-1] if open_nodes else None
            row = [signed(node.key) if node.key in shared else None, None, node.low, len(open_nodes), None,
                   node.convs, node.children, node.leaves, node.saved, node.end]
            if parent is None:
                done.append(row)
                return
            parent.low = node.low if parent.low is None else min(parent.low, node.low)
            parent.convs += node.convs
            parent.children += node.is_new
            parent.leaves += node.leaves
            parent.saved += node.saved
            if parent.key in shared:
                row[1] = signed(parent.key)
                done.append(row)
            else:
                parent.waiting.append(row)

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], NODE_FIELDS)

        for batch in batches:
            for number, turns, chars, key, low, convs in zip(*(column.to_pylist() for column in batch.columns)):
                if not open_nodes:
                    continued = begun.get(number, -1)
                    open_nodes.append(Node(0, 0, 0, continued < 0))
                else:
                    continued = -1
                depth = common_length([node.turn for node in open_nodes[1:]], turns)
                while len(open_nodes) > depth + 1:
                    close()
                for k in range(depth, len(turns)):
                    open_nodes.append(Node(child_key(open_nodes[-1].key, turns[k]), turns[k], chars[k], k >= continued))
                last = open_nodes[-1]
                last.convs += convs
                last.low = low if last.low is None else min(last.low, low)
                last.end = key
            if len(done) > 10000:
                yield flush()
        while open_nodes:
            close()
        if done:
            yield flush()
    return build


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each key, which arrive in order."""
    current, digest = None, None
    for batch in batches:
        keys, digests = [], []
        for key, ids in zip(batch.column("end_key").to_pylist(), batch.column("ids").to_pylist()):
            if key == current:
                digest.update(b"," + ids.encode())
                continue
            if digest is not None:
                keys.append(current)
                digests.append(digest.hexdigest())
            current, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(digests, pa.string())],
                                         ["end_key", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])],
                                         ["end_key", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """For each ``end_key``, the hash of its conversations' ids in ascending order.

    The ids of a very common conversation are sorted and joined in pieces by
    many tasks; the last one only reads the pieces, one after the other.
    """
    piece = F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")
    pieces = (paths.groupBy("end_key", piece)
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (pieces.repartition("end_key").sortWithinPartitions("end_key", "piece").select("end_key", "ids")
            .mapInArrow(_digest_batches, "end_key long, ends_sha256 string"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``paths`` has one row per conversation: ``conv_id``, ``turns`` and
    ``chars`` as ``conversation_paths`` gives them; a conversation may have no
    turns. A node is told by its lowest conversation ``conv_id`` and its
    ``depth``. ``saved_tokens`` is what its subtree saves if each shared turn
    is stored once, in code points. ``ends_sha256`` covers the ids of the
    conversations that end there. Without conversations there are no nodes.
    """
    spark = paths.sparkSession
    paths = save(paths.select("conv_id", "turns", "chars", F.xxhash64("turns").alias("end_key")), "paths")
    work_dir(spark)
    ranges = (paths.groupBy("turns", "chars", "end_key")
              .agg(F.min("conv_id").alias("low"), F.count("*").alias("convs"))
              .repartitionByRange("turns").sortWithinPartitions("turns")
              .select(F.spark_partition_id().cast("long").alias("number"), "turns", "chars", "end_key", "low", "convs")
              .checkpoint())
    borders = ranges.groupBy("number").agg(F.min("turns"), F.max("turns")).collect()
    plan = spark.sparkContext.broadcast(skeleton([tuple(row) for row in borders]))
    nodes = save(ranges.mapInArrow(_node_batches(plan), NODE_TYPE), "trie-nodes")

    parts = nodes.where("key IS NOT NULL").groupBy("key", "depth").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("end_key").alias("end_key"))
    whole = parts.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*NODE_FIELDS)
    parents = parts.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    # The skeleton is as small as what the tasks already have. A node where no conversation
    # ends gets a key of its own, so that these nodes do not meet in one task.
    found = (nodes.where("key IS NULL").unionByName(whole).join(F.broadcast(parents), "parent_key", "left")
             .withColumn("ends", F.coalesce("end_key", F.xxhash64("conv_id", "depth"))))
    digests = end_digests(paths).withColumnRenamed("end_key", "ends")
    return found.join(digests, "ends", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens",
        F.when(F.col("end_key").isNotNull(), F.col("ends_sha256")).otherwise(NO_IDS).alias("ends_sha256"))
