"""The prefix trie against one built in memory; the conversations are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from runledger.llm.conversation_trie import conversation_paths, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, chars string"


def in_memory(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple((role, text) for _, _, role, text in sorted(found)) for conv, found in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    out = []
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(paths[c]) == len(node))
        out.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns(seed):
    pick = random.Random(seed)
    rows = [(None, 0, "user", "in no conversation"), (5000, None, None, None), (5001, 2, "user", "é" * 3000),
            (5001, 2, "user", "é" * 3000), (5001, None, "system", "first")]
    for conv in range(300):
        if pick.random() < 0.4:  # one conversation that many repeat
            rows += [(conv, t, "user", f"common {t}") for t in range(4)]
        else:
            rows += [(conv, t, pick.choice(["user", None]), pick.choice(["a", "bb", "", None]))
                     for t in range(pick.randrange(1, 7))]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_same_nodes_as_in_memory(spark, ranges):
    rows = made_up_turns(ranges)
    settings = {"spark.sql.shuffle.partitions": str(ranges), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        turns = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
        found = prefix_trie(conversation_paths(turns)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, found), key=str) == in_memory(rows)


def test_conversations_without_turns(spark):
    paths = spark.createDataFrame([(3, [], []), (2, [], [])], "conv_id long, turns array<long>, chars array<long>")
    digest = hashlib.sha256(b"2,3").hexdigest()
    assert [tuple(row) for row in prefix_trie(paths).collect()] == [(2, 0, None, 2, 0, 1, 0, digest)]


def test_no_conversations(spark):
    assert prefix_trie(conversation_paths(spark.createDataFrame([], SCHEMA))).collect() == []
