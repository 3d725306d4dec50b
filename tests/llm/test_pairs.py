"""Operators that compare documents, against brute force. All texts are made up for the tests."""

import random
from itertools import combinations

import pytest

from runledger.llm import decontamination, line_dedup, near_duplicates
from runledger.llm.components import connected_components, join_components


def _lowest(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(90), rng.randrange(90)) for _ in range(70)] + [(k, k + 1) for k in range(100, 130)]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _lowest({n for a, b in links if a != b for n in (a, b)}, links)


def test_components_with_further_links(spark):
    rng = random.Random(4)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(80)]
    first, more = (spark.createDataFrame(part, "a long, b long") for part in (links[:50], links[50:]))
    got = {r["node"]: r["component"] for r in join_components(connected_components(first), more).collect()}
    assert got == _lowest({n for a, b in links if a != b for n in (a, b)}, links)


def _family(rng, size, length=200):
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    for _ in range(size):
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(length)] = f"e{rng.randrange(10 ** 6)}"
        yield " ".join(copy)


def _sets(texts, width):
    for text in texts:
        words = (text or "").lower().split()
        yield {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def _components(sets, percent):
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return _lowest(range(len(sets)), links)


@pytest.mark.parametrize("width, percent, chosen", [(3, 85, {"width": 3, "percent": 85}), (5, 80, {})])
def test_near_duplicates_equal_brute_force(spark, width, percent, chosen):
    rng = random.Random(2)
    texts = [t for size in (60, 5, 2, 1, 1, 1) for t in _family(rng, size)]
    texts += [texts[3], texts[3].upper(), "two words", "Two  words", "", None, "  "]
    rng.shuffle(texts)
    table = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, node int")
    sets = list(_sets(texts, width))
    expected = _components(sets, percent)
    rows = near_duplicates.find_duplicates(table, **chosen).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert all(r["kept"] == (expected[r["doc_id"]] == r["doc_id"]) for r in rows)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)


def test_links_to_untypical_members_of_a_large_family(spark):
    sets = {k: {*range(100), 1000 + k} for k in range(40)}
    for k in range(40):  # the second of each two is similar to the first alone
        first = {*range(100)} - {*range(k, k + 7)} | {2000 + 20 * k + n for n in range(7)}
        second = first - {*range(k + 10, k + 17)} | {2000 + 20 * k + n for n in range(7, 14)}
        sets[100 + k], sets[200 + k] = first, second
    keys = spark.createDataFrame([(1, node, 500 - node) for node in sets], "key long, node long, weight long")
    table = spark.createDataFrame([(n, sorted(s)) for n, s in sets.items()], "node long, shingles array<long>")
    nodes = list(sets)
    expected = _components([sets[n] for n in nodes], 85)
    found = {r["node"]: r["component"] for r in near_duplicates.link_groups(keys, table, 85).collect()}
    assert found == {nodes[k]: nodes[low] for k, low in expected.items()}
    assert set(found.values()) == {0}


def test_leaks_survive_substitutions(spark):
    rng = random.Random(3)

    def prose(n):
        return [f"p{rng.randrange(4000)}" for _ in range(n)]

    items = [prose(n) for n in (13, 20, 40)]
    rows, expected = [(100, None), (101, ""), (102, " ".join(prose(300)))], set()
    for k in range(60):
        item = rng.randrange(3)
        passage = list(items[item])
        for place in rng.sample(range(13), 2):
            passage[place] = "changed"
        rows.append((k, " ".join([*prose(rng.randrange(30)), *passage, *prose(5)]).upper()))
        expected.add((k, item))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, ", ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert decontamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_short_items_with_substitutions_at_all_places(spark):
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in range(4, 13)}
    rows, expected = [], set()
    for n, item in items.items():
        for places in combinations(range(n), n // 5):
            words = ["changed" if k in places else word for k, word in enumerate(item)]
            if n > 4:
                expected.add((len(rows), n))
            rows.append((len(rows), " ".join(["before", *words, "after"])))
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in items.items()], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


@pytest.mark.parametrize("a, b, matches", [
    ([1, 2, 3, 4], [1, 2, 9, 3, 4], [(0, 0), (1, 1), (2, 3), (3, 4)]),
    ([7, 1, 7, 2, 7], [8, 1, 8, 2, 8], [(1, 1), (3, 3)]), ([], [1], []), ([1, 1], [1, 1, 1], [(0, 0), (1, 1)])])
def test_patience_align(a, b, matches):
    assert line_dedup.patience_align(a, b) == matches


def test_shared_passages_go_from_later_documents(spark):
    rng = random.Random(4)

    def sentence(n=9):
        return " ".join(["Word", *(f"s{rng.randrange(10 ** 6)}" for _ in range(n - 1))]) + "."

    passage = " ".join(sentence() for _ in range(6))
    licence = "Released under the MIT License."
    own = {k: [sentence(), sentence(), sentence()] for k in range(5)}
    rows = [(k, f"{a}\n{b[:-1]} {passage}\n{c}\n{licence}", "x") for k, (a, b, c) in own.items()]
    rows += [(9, rows[2][1], "x"), (10, None, "x"), (11, "", "x"), (None, passage, "x")]
    got = {r["doc_id"]: r for r in line_dedup.remove_shared_passages(
        spark.createDataFrame(rows, "doc_id long, text string, cut string")).collect()}
    assert len(got) == len(rows) and got[0]["text"] == rows[0][1]
    for k in range(1, 5):
        assert got[k]["text"].split() == f"{own[k][0]} {own[k][1][:-1]} {own[k][2]} {licence}".split()
        assert got[k]["removed_words"] == 54
    assert got[9]["text"] in ("", licence) and got[None]["text"] == ""
    assert got[10]["text"] is None and got[11]["text"] == ""


def test_short_passages_between_other_lines(spark):
    rng = random.Random(7)

    def lines(n):
        return [" ".join(["Word", *(f"s{rng.randrange(10 ** 6)}" for _ in range(5))]) + "." for _ in range(n)]

    rows, own = [], {}
    for k in range(40):
        passage, own[100 + k] = lines(4), lines(12)
        rows += [(k, " ".join([*lines(6), *passage, *lines(6)])),
                 (100 + k, " ".join([*own[100 + k][:6], *passage, *own[100 + k][6:]]))]
    got = line_dedup.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.where("doc_id >= 100").collect()} == {
        k: " ".join(left) for k, left in own.items()}


def test_repeated_lines_are_found_after_the_alignment():
    blocks = line_dedup.common_blocks([1, 2, 3, 9, 1, 2, 3], [8, 1, 2, 3], [10] * 7, 20)
    assert {k for begin, end in blocks for k in range(begin, end)} == {0, 1, 2, 4, 5, 6}
    assert line_dedup.common_blocks([1, 2], [2, 1], [10, 10], 20) == []


def test_passages_in_text_without_punctuation(spark):
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    passage = words(150)
    rows = [(k, " ".join(words(40) + passage + words(40))) for k in range(4)]
    got = line_dedup.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    known = {tuple(passage[k:k + 50]) for k in range(101)}
    for row in got:
        left = row["text"].split()
        found = known & {tuple(left[k:k + 50]) for k in range(len(left) - 49)}
        assert len(found) == (101 if row["doc_id"] == 0 else 0)
        assert left[:40] == rows[row["doc_id"]][1].split()[:40]


def test_columns_of_the_user_come_back(spark):
    passage = " ".join(f"word{k}" for k in range(40))
    rows = [(k, passage if k < 3 else None, "mine", 5, k) for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string, node int, removed_lines long")
    found = {r.doc_id: r for r in line_dedup.remove_shared_passages(docs).collect()}
    assert {k: r.text for k, r in found.items()} == {0: passage, 1: "", 2: "", 3: None, 4: None}
    assert all((r.cut, r.node, r.removed_lines) == ("mine", 5, k) for k, r in found.items())
    assert line_dedup.remove_shared_passages(docs.limit(0)).collect() == []
