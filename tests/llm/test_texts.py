"""Operators on single texts, compared with plain Python. All texts are made up for the tests."""

import base64
import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger.llm import byte_bpe, language_model, line_rules, page_text, token_counts, toxicity, url_rules

TEXTS = ["the cat sat on the mat. " * 6, "", None, "a", "Don't  stop\n\n\tNOW!!  123 456 ééé ß", " \n ",
         "x" * 3000, "one two three four five six seven eight nine\n" * 5 + "tail # * $", "日本語 テキスト <|endoftext|>",
         "a\nb\na\n b\na", "aaa" * 50 + " " + "zq" * 40]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "n", 7) for k, text in enumerate(TEXTS)] + [(1, TEXTS[1], "n", 7), (None, "a b", None, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int").repartition(3)


def test_token_counts_and_cache(spark, docs, tmp_path):
    import sentencepiece
    path = token_counts.tokenizer_file(None, token_counts.PIECE_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    cache = str(tmp_path / "cache")
    for _ in range(2):
        rows = token_counts.count_tokens(docs, cache, path).collect()
        assert len(rows) == len(TEXTS) + 2
        for r in rows:
            text = "a b" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
            assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
        assert spark.read.parquet(cache).count() == len({t or "" for t in [*TEXTS, "a b"]})


def test_byte_bpe_equals_the_library_and_round_trips(docs):
    import tiktoken
    path = token_counts.tokenizer_file(None, byte_bpe.RANK_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    for r in byte_bpe.decode_ids(encoded, path).where("doc_id IS NOT NULL").collect():
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    for r in byte_bpe.round_trip_digests(docs, path).where("doc_id IS NOT NULL").collect():
        text = TEXTS[r["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(r)[1:] == (len(ids), sha256(packed).hexdigest(), sha256(text.encode()).hexdigest())


def _plain_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    places = defaultdict(list)
    for k in range(len(words) - 7):
        places[tuple(words[k:k + 8])].append(k)
    repeated = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(8)}
    return (len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(docs):
    for r in line_rules.judge_documents(docs).where("doc_id IS NOT NULL").collect():
        assert tuple(r)[1:6] == _plain_counts(TEXTS[r["doc_id"]] or "")
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])


def test_frequent_lines_are_counted_in_documents_per_host(spark):
    body = "this line number {} belongs to one page alone and to no other page of the site at all and is long enough"
    menu = "Home About Contact"
    rows = [(k, "a", f"{menu}\n{body.format(k)}") for k in range(4)]
    rows += [(10 + k, "b", f"{menu}\n{body.format('x')}") for k in range(9)]  # each exact copy counts
    rows += [(40, "c", f"{menu}\n{body.format('y')}")] * 9  # a repeated row is one document
    rows += [(30, "a", "\n".join([menu] * 30))]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    judged = line_rules.judge_documents(table, max_documents=3, max_repeated=1.0)
    got = {r["doc_id"]: r for r in judged.collect()}
    assert all(got[k]["removed_lines"] == [0] and got[k]["kept"] for k in range(4))
    assert all(got[10 + k]["removed_lines"] == [0, 1] and not got[10 + k]["kept"] for k in range(9))
    assert got[40]["removed_lines"] == [] and got[40]["kept"]
    assert not got[30]["kept"] and got[30]["words_left"] == 0
    text = table.join(judged, "doc_id").where("doc_id = 2").select(
        line_rules.without_lines("text", "removed_lines").alias("t")).first()["t"]
    assert text == body.format(2)


def test_unigram_scores_are_exact(docs):
    scored = language_model.score_texts(docs, F.col("doc_id") % 2 == 0)
    tokens = {k: [w.lower() for w in WORD.findall(t or "")] + [None] for k, t in enumerate(TEXTS)}
    count = Counter(w for k, words in tokens.items() if k % 2 == 0 for w in words)
    total, distinct = sum(count.values()), len(count)
    for r in scored.where("doc_id IS NOT NULL").collect():
        words = tokens[r["doc_id"]]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in count for w in words), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_scores_do_not_depend_on_the_size_of_the_filter(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(k, " ".join(f"w{n}" for n in rng.integers(0, 5000, 10_000))) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    large = {r["doc_id"]: r["score"] for r in language_model.score_texts(table, F.lit(True)).collect()}
    monkeypatch.setattr(language_model, "MAX_FILTER_BYTES", language_model.SEGMENT_BYTES)
    small = {r["doc_id"]: r["score"] for r in language_model.score_texts(table, F.lit(True)).collect()}
    assert small == pytest.approx(large, rel=0.01)


def test_maximal_segments():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])
    assert toxicity.maximal_segments(scores) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for k in range(400):
        text = list(rng.choice(words, 60))
        if k % 4 == 0:
            text[10:13] = ["vileness", "vilest", "nasty"]
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    unseen = table.where("doc_id >= 300").drop("toxic").unionByName(
        spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    for r in toxicity.find_passages(unseen, model).collect():
        toxic = r["doc_id"] >= 0 and r["doc_id"] % 4 == 0
        assert (r["score"] >= toxicity.TOXIC_FROM) == toxic
        assert any(p["begin"] <= 10 < p["end"] for p in r["passages"]) == toxic
    assert toxicity.without_toxic(unseen, model).count() == 77


def test_main_text():
    page = """<html><head><title>T</title><script>var t = "</p>";</script></head><body><nav><a href=1>Home</a></nav>
      <div class="cookie-notice">We use cookies. Accept them, please.</div><article><h1>Fish &amp; chips</h1>
      <p>Fry   the fish.<br>Then the chips.<p>Eat.</p><form><label>Mail</label></form></article>
      <div id="comments"><p>What a lovely recipe, I will make it again.</p></div><footer>&copy; us</footer>"""
    assert page_text.main_text(page) == "Fish & chips\n\nFry the fish. Then the chips.\n\nEat."
    assert page_text.main_text("") == page_text.main_text("<p>") == ""
    for head in ("<head>", '<head class="social">'):  # an end tag may be left out
        assert page_text.main_text(page.replace("<head>", head).replace("</head>", "")) == page_text.main_text(page)


def test_url_rules(spark):
    urls = ["https://a.Example.org/en/12?x", "http://example.org/es/", "http://notorg/", "x.com", None,
            "http://b.com/de/1#y", "http://b.com?/de/", "ftp://org/", "http://example.org/en/2"]
    rules = spark.createDataFrame(url_rules.DEFAULT_RULES, "host string, path string, verdict string")
    table = spark.createDataFrame(list(enumerate([*urls, urls[0]])), "page_id int, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(table, rules).collect()}
    assert got == {
        0: ("a.example.org", "/en/12", "example.org/en/1", "block"), 1: ("example.org", "/es/", "example.org/es/", "block"),
        2: ("notorg", "/", None, "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("b.com", "/de/1", "com/de/", "block"), 6: ("b.com", "", None, "allow"), 7: ("org", "/", "org/", "allow"),
        8: ("example.org", "/en/2", "org/", "allow"), 9: ("a.example.org", "/en/12", "example.org/en/1", "block")}


def test_empty_tables(docs):
    none = docs.where("false")
    assert line_rules.judge_documents(none).count() == 0
    assert byte_bpe.encode_texts(none, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0


ARTICLE = ("<h1>Bread</h1><p>Mix the flour with water, and wait for an hour before you go on.</p>"
           "<p>Then knead the dough. It should be smooth and soft when you are done with it.</p>")


@pytest.mark.parametrize("body", [
    "<div class='layout has-sidebar'>%s</div>", "<div class='page no-sidebar'>%s</div>", "<div class='box widget'>%s</div>",
    "<div class='content comments-open'>%s</div>", "<div class='site nav-fixed'>%s</div>",
    "<form id='aspnetForm'>%s</form>", "<select><option>one<option>two%s"])
@pytest.mark.parametrize("article", [ARTICLE, f"<article>{ARTICLE}</article>", f"<div class=text>{ARTICLE}</div>"])
def test_layouts_keep_their_article(body, article):
    comments = "<section id=comments><h2>Comments</h2><article class=comment>" + "I made it, and liked it. " * 40 + "</article></section>"
    page = f"<nav><a href=x>Home</a></nav>{body % (article + comments)}<div class=footer>Imprint and more</div>"
    assert page_text.main_text(page).split("\n\n") == [
        part for part in re.split(r"</?(?:h1|p)>", ARTICLE) if part]


def test_cut_equals_the_cheapest_of_all():
    for seed in range(200):
        pick = random.Random(seed)
        n = pick.randrange(1, 9)
        gain = [pick.randrange(-9, 10) for _ in range(n)]
        edges = [(a, b, pick.randrange(7)) for a in range(n) for b in range(a) if pick.random() < 0.5]

        def price(side):
            return (sum(abs(g) for g, content in zip(gain, side) if g and content != (g > 0))
                    + sum(capacity for a, b, capacity in edges if side[a] != side[b]))
        cheapest = min(price(side) for side in product([False, True], repeat=n))
        assert price(page_text.label(gain, edges)) == cheapest
