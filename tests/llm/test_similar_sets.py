"""Similar documents against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from runledger.llm.similar_sets import link_similar

SCHEMA = "doc_id long, text string, node string, size int"


def shingles(text, width):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()]
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


def by_all_pairs(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            group = [group[a] if g == group[b] else g for g in group]
    lowest = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            lowest[g] = min(lowest.get(g, doc_id), doc_id)
    return sorted(((i, len(s), lowest.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=str)


def made_up_corpus(seed):
    """Families of near copies around the limit, templates with few own words, and odd rows."""
    pick = random.Random(seed)
    rows = [(1000, None), (1001, ""), (1002, " \n "), (1003, "One two"), (1004, "one TWO"), (1005, "one two"),
            (1006, "word " * 500), (1006, "word " * 500), (None, "one two"), (None, "alone without an id")]
    for family in range(6):
        base = [f"w{pick.randrange(3000)}" for _ in range(pick.choice([12, 40, 150, 600]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(pick.randrange(1 + len(base) // 25)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(copy[:len(copy) - pick.randrange(3)])))
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("width, percent, seed", [(3, 90, 1), (5, 80, 2), (2, 60, 3)])
def test_same_groups_as_all_pairs(spark, width, percent, seed):
    rows = made_up_corpus(seed)
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA).repartition(5)
    found = link_similar(docs, width=width, percent=percent).collect()
    assert sorted(map(tuple, found), key=str) == by_all_pairs(rows, width, percent)


def test_no_documents(spark):
    assert link_similar(spark.createDataFrame([], SCHEMA)).collect() == []
