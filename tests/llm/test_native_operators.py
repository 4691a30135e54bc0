"""Fingerprints, benchmark passages and the toxicity chain on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from spendlens.llm.decontaminate import _weighted_shingles, find_passages, rarest_shingles
from spendlens.llm.expressions import in_share, word_list
from spendlens.llm.fingerprints import as_text, containment, likeness, merge, sketch
from spendlens.llm.toxicity import toxicity_of, train_chain


def made_up(rng, n):
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(99)}" for _ in range(n)]


def test_fingerprints_estimate_what_texts_share(spark):
    words = made_up(random.Random(1), 8000)
    long, part = " ".join(words), " ".join(words[:2000])
    rows = [(long, part), (long, long.upper()), ("", None), ("a b", "a  B"), ("a b", "b a"), ("a", "")]
    pairs = spark.createDataFrame(rows, "a string, b string").withColumns({"a": sketch(F.col("a")), "b": sketch(F.col("b"))})
    a, b = F.col("a"), F.col("b")
    got = pairs.select(likeness(a, b), containment(b, a), likeness(merge(a, b), a), as_text(a) == as_text(b)).collect()
    assert abs(got[0][0] - 0.25) < 0.05 and got[0][1] == got[0][2] == 1
    assert [r[0] for r in got[1:]] == [1, 1, 1, 0, 0]
    assert [r[3] for r in got] == [False, True, True, True, False, False]


def test_merged_fingerprints_are_those_of_all_shingles(spark):
    rng = random.Random(3)
    texts = [" ".join(made_up(rng, n)) for n in [0, 1, 5, 5, 6, 7, 7, 9, 12, 40, 300]]
    rows = [(a, b) for a in texts for b in texts]
    hashes = lambda column: sketch(F.col(column), scale=1)  # keeps every shingle
    df = spark.createDataFrame(rows, "a string, b string")
    merged = merge(sketch(F.col("a")), sketch(F.col("b")))
    for r in df.select(merged.alias("got"), hashes("a").alias("x"), hashes("b").alias("y")).collect():
        every = sorted({*r.x, *r.y})
        low = [h for h in every if h < (1 << 48) // 8]
        assert r.got == (low or every[:1])


def test_passages_are_found_where_they_lie(spark):
    rng = random.Random(2)
    item, other = made_up(rng, 40), made_up(rng, 25)
    changed = [*item[:39], "changed"]
    texts = {
        1: made_up(rng, 30) + item + made_up(rng, 50),
        2: changed + made_up(rng, 9),
        3: made_up(rng, 200),
        4: item[:15] + made_up(rng, 90),
        5: other + item + other,
        6: [],
    }
    docs = [(i, " ".join(t), 1) for i, t in texts.items()] + [(7, None, 1), (None, " ".join(item), 1), (1, " ".join(texts[1]), 1)]
    items = [(10, " ".join(item).upper()), (11, " ".join(other)), (12, "too short"), (13, None), (None, "a b c d e f")]
    found = find_passages(
        spark.createDataFrame(docs, "doc_id long, text string, n_words int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_words) for r in found) == [
        (1, 10, 30, 40),
        (2, 10, 0, 40),
        (5, 10, 25, 40),
        (5, 11, 0, 25),
    ]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_passages(none, spark.createDataFrame(items, "item_id long, text string")).collect() == []


def weighted_shingles(words):
    return {tuple(words[i : i + 5]): len("".join(words[i : i + 5])) for i in range(len(words) - 4)}


def test_all_edited_passages_that_are_alike_enough_are_found(spark):
    rng = random.Random(4)
    docs, items, alike = [], [], set()
    for i in range(600):
        item = made_up(rng, rng.choice([40, 80, 120, 200]))
        copy = list(item)
        for at in rng.sample(range(len(item)), max(1, len(item) // 40)):
            copy[at] = "changed"
        a, b = weighted_shingles(item), weighted_shingles(copy)
        shared = sum(a[s] for s in a.keys() & b.keys())
        if shared >= 0.75 * (sum(a.values()) + sum(b.values()) - shared):
            alike.add((i, i))
        docs.append((i, " ".join(made_up(rng, 20) + copy + made_up(rng, 20))))
        items.append((i, " ".join(item)))
    found = find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert len(alike) > 300
    assert {(r.doc_id, r.item_id) for r in found.collect()} == alike


def test_chain_passes_probabilities_on(spark):
    # made-up labels: "rude" depends on one word, "severe" on another among the rude texts
    rng = random.Random(3)
    rows = []
    for i in range(300):
        rude, severe = i % 3 == 0, i % 6 == 0
        words = made_up(rng, 12) + ["grumph"] * rude + ["zorbling"] * severe
        rows.append((i, " ".join(words), int(rude), int(severe) if i % 10 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude int, severe int")
    chain = train_chain(docs, ("rude", "severe"))
    assert len(chain.models[1].earlier) == 1
    texts = [("well hello",), ("you GRUMPH!",), ("grumph zorbling",), (None,), ("",)]
    scored = spark.createDataFrame(texts, "text string").select(toxicity_of(F.col("text"), chain).alias("t")).collect()
    assert [(r.t.rude > 0.5, r.t.severe > 0.5) for r in scored] == [
        (False, False),
        (True, False),
        (True, True),
        (False, False),
        (False, False),
    ]
    nothing = train_chain(docs.limit(0), ("rude", "severe"))
    assert docs.limit(1).select(toxicity_of(F.col("text"), nothing)["severe"]).first()[0] == 0.5


def best_similarity(item, words):
    """The greatest weighted similarity of an item and any window of its length."""
    a, found = weighted_shingles(item), 0
    for first in range(len(words) - len(item) + 1):
        b = weighted_shingles(words[first : first + len(item)])
        shared = sum(a[s] for s in a.keys() & b.keys())
        found = max(found, shared / (sum(a.values()) + sum(b.values()) - shared))
    return found


def test_recall_of_replaced_inserted_and_deleted_words(spark):
    rng = random.Random(6)
    phrase = made_up(rng, 12)  # every item and most documents hold this
    docs, items, alike = [], [], set()
    for i in range(400):
        item = phrase + made_up(rng, rng.choice([25, 40, 90]))
        copy = list(item)
        for at in sorted(rng.sample(range(len(item)), max(1, len(item) // 40)), reverse=True):
            edit = rng.choice(["replace", "insert", "delete"])
            copy[at : at + (edit != "insert")] = [] if edit == "delete" else ["changed"]
        words = made_up(rng, 20) + copy + made_up(rng, 20)
        if best_similarity(item, words) >= 0.75:
            alike.add((i, i))
        docs.append((i, " ".join(words)))
        items.append((i, " ".join(item)))
    docs += [(1000 + i, " ".join(phrase + made_up(rng, 50))) for i in range(300)]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), items)
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert len(alike) > 200 and got <= alike and len(got) >= 0.98 * len(alike)


def test_a_common_phrase_is_not_looked_up(spark):
    rng = random.Random(7)
    phrase = made_up(rng, 10)
    texts = [(i, " ".join(phrase + made_up(rng, 20))) for i in range(500)]
    words = spark.createDataFrame(texts, "item_id long, text string").select("item_id", word_list(F.col("text")).alias("words"))
    items = words.select("item_id", "words", F.size("words").alias("n_words"), _weighted_shingles(F.col("words")).alias("item"))
    looked_up = rarest_shingles(items).groupBy("shingle").count()
    assert looked_up.agg(F.max("count")).first()[0] == 1


def test_short_items_occur_exactly(spark):
    items = spark.createDataFrame([(1, "To be"), (2, "x"), (3, ""), (4, None), (5, "a b c d"), (5, "a b c d")], "item_id long, text string")
    texts = [(1, "or not to  BE that"), (2, "to the bee"), (3, "x"), (4, None), (5, "a b c d"), (6, "b c d"), (None, "x"), (5, "a b c d")]
    docs = spark.createDataFrame([(*t, "clash") for t in texts], "doc_id long, text string, item_id string")
    got = sorted((r.doc_id, r.item_id, r.first_word, r.n_words) for r in find_passages(docs, items).collect())
    assert got == [(1, 1, 2, 2), (3, 2, 0, 1), (5, 5, 0, 4)]


def test_texts_are_read_whole_for_toxicity(spark):
    # made-up labels: one word that differs after its sixth letter, and a clause without spaces
    rng = random.Random(8)
    rows = []
    for i in range(400):
        words = " ".join(made_up(rng, 8)) + (" snarlfulness" if i % 4 == 0 else " snarlfully") + " 我们今天去公园散步"
        rows.append((i, words + ("骂人" if i % 4 == 1 else "看花"), int(i % 4 < 2)))
    chain = train_chain(spark.createDataFrame(rows, "doc_id long, text string, rude int"), ("rude",))
    texts = [("snarlfulness",), ("snarlfully",), ("snarlfully 我们今天去公园散步骂人",), (None,), ("",), (" \n",)]
    scored = spark.createDataFrame(texts, "text string").select(toxicity_of(F.col("text"), chain)["rude"].alias("p")).collect()
    assert [r.p > 0.5 for r in scored] == [True, False, True, False, False, False]
    assert [r.p for r in scored[3:]] == [0, 0, 0]


def test_samples_of_very_large_corpora_are_not_empty(spark):
    share = 6000 / 10**11
    picked = spark.range(10**8).where(in_share(F.col("id"), share * 1000)).count()
    assert 5000 < picked < 7000
    assert spark.range(1).select(F.lit(share) > 0).first()[0]
