"""Find passages of a benchmark in a corpus.

Each passage is looked for in windows of its own length:

1. A window like an item holds at least one of the item's rarest shingles, if those carry more of
   its weight than may differ. Only they are looked up in the corpus, so a phrase that many items
   share leads nowhere. Windows are placed where such a shingle makes a document and an item line up.
2. Each window gets a SimHash. Cutting fingerprints into one block more than ``RADIUS`` bits may
   differ leaves, by the pigeonhole principle, an equal block in every pair within the radius, so an
   equi-join on blocks finds all of them.
3. What it finds is verified with the weighted shingles themselves.

Items shorter than a shingle are looked up as they are. All of it is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.expressions import WIDTH, hash_runs, let, word_list
from spendlens.operators.joins import broadcast_if_small
from spendlens.session import checkpoint_dir, table_path

# The least share of all shingle weight that a window and an item have in common.
SIMILARITY = 0.75
# Fingerprints may differ in so many of their 64 bits. At the least similarity they differ in 11 on
# average, with a deviation of 3, so about one pair in a thousand lies beyond.
RADIUS = 20
_CUTS = [round(i * 64 / (RADIUS + 1)) for i in range(RADIUS + 2)]


def _weighted_shingles(words: Column) -> Column:
    """Distinct (hash, weight) of each shingle; longer words weigh more than short, common ones."""

    def pair(hashes: Column) -> Column:
        weight = lambda i: F.length(F.array_join(F.slice(words, i + 1, WIDTH), ""))
        return F.array_distinct(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), weight(i).alias("weight"))))

    return let(hash_runs(words), pair)


def _total(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + s["weight"])


def simhash(shingles: Column) -> Column:
    """64 bits, each the majority of that bit among all shingle hashes, by weight."""
    half = _total(shingles) / 2

    def bits(first: int) -> Column:
        votes = lambda b: F.aggregate(shingles, F.lit(0), lambda n, s: n + s["weight"] * F.getbit(s["hash"], b))
        each = F.transform(F.sequence(F.lit(first), F.lit(first + 31)), lambda b: F.when(votes(b) > half, "1").otherwise("0"))
        return F.conv(F.array_join(each, ""), 2, 10).cast("long")

    return F.shiftleft(bits(0), 32).bitwiseOR(bits(32))


def _blocks(fingerprint: Column) -> Column:
    """(number, bits) of each block of a fingerprint."""
    cut = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    parts = [cut(a, b) for a, b in zip(_CUTS, _CUTS[1:])]
    return F.array(*[F.struct(F.lit(i).alias("block"), part.alias("part")) for i, part in enumerate(parts)])


def rarest_shingles(items: DataFrame) -> DataFrame:
    """(shingle, n_words, at, item_id): where each item has the shingles that the fewest items have.

    They carry just more than the share of an item's weight that a window may lack.
    """
    each = items.select(
        "item_id", "n_words", _total(F.col("item")).alias("total"), F.explode("item").alias("s")
    ).select("item_id", "n_words", "total", F.col("s.hash").alias("shingle"), "s.weight")
    holders = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    rare_first = Window.partitionBy("item_id").orderBy("holders", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("weight").over(rare_first), F.lit(0))
    rare = each.join(holders, "shingle").withColumn("_before", before)
    rare = rare.where(F.col("_before") <= (1 - SIMILARITY) * F.col("total")).select("item_id", "shingle")
    places = items.select("item_id", "n_words", F.posexplode(hash_runs(F.col("words"))).alias("at", "shingle"))
    return places.join(rare, ["item_id", "shingle"]).select("shingle", "n_words", "at", "item_id")


def _find_alike(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Passages like ``items`` of at least one shingle: doc_id, item_id, first, n_words, similarity."""
    items = items.select("item_id", "n_words", "words", _weighted_shingles(F.col("words")).alias("item"))
    items = items.withColumn("item_bits", simhash(F.col("item"))).checkpoint()
    index = rarest_shingles(items).groupBy("shingle", "n_words", "at").agg(F.collect_set("item_id").alias("ids"))
    place = F.struct(F.greatest(F.col("position") - F.col("at"), F.lit(0)).alias("first"), "n_words", "ids")
    found = (
        docs.select("doc_id", F.posexplode(hash_runs(word_list(F.col("text")))).alias("position", "shingle"))
        .join(broadcast_if_small(index.checkpoint()), "shingle")
        .groupBy("doc_id")
        .agg(F.collect_set(place).alias("places"))
        .checkpoint()
    )

    def cut(words: Column) -> Column:
        part = lambda w: _weighted_shingles(F.slice(words, w["first"] + 1, w["n_words"])).alias("window")
        return F.transform("places", lambda w: F.struct(w["first"].alias("first"), w["n_words"].alias("n_words"), w["ids"].alias("ids"), part(w)))

    windows = (
        docs.join(broadcast_if_small(found), "doc_id")
        .select("doc_id", F.explode(let(word_list(F.col("text")), cut)).alias("w"))
        .select("doc_id", "w.*")
        .withColumn("bits", simhash(F.col("window")))
        .withColumn("item_id", F.explode("ids"))
        .drop("ids", "n_words")
        .withColumn("b", F.explode(_blocks(F.col("bits"))))
    )
    keyed = items.select("item_id", "n_words", "item", "item_bits", F.explode(_blocks(F.col("item_bits"))).alias("b"))
    near = (
        windows.join(broadcast_if_small(keyed), ["item_id", "b"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .dropDuplicates(["doc_id", "item_id", "first"])
    )
    shared = _total(F.array_intersect("window", "item"))
    similarity = let(shared, lambda s: s / (_total(F.col("window")) + _total(F.col("item")) - s))
    alike = near.select("doc_id", "item_id", "first", "n_words", similarity.alias("similarity"))
    return alike.where(F.col("similarity") >= SIMILARITY)


def _find_exactly(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The same for items of fewer words than a shingle, which must occur word for word."""
    phrases = items.select("item_id", "n_words", hash_runs(F.col("words"))[0].alias("phrase"))
    found = docs.select("doc_id", F.lit(0).alias("first"), F.lit(0).alias("n_words"), F.lit(0).cast("long").alias("phrase")).limit(0)
    for (n,) in phrases.select("n_words").distinct().collect():  # 1 to 4
        words = F.filter(F.array(word_list(F.col("text"))), lambda w: F.size(w) >= n)
        runs = docs.select("doc_id", F.explode(words).alias("words"))
        runs = runs.select("doc_id", F.posexplode(hash_runs(F.col("words"), n)).alias("first", "phrase"))
        found = found.unionByName(runs.withColumn("n_words", F.lit(n)))
    same = found.join(broadcast_if_small(phrases), ["n_words", "phrase"])
    return same.select("doc_id", "item_id", "first", "n_words", F.lit(1.0).alias("similarity"))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents (``doc_id``, ``text``) hold items (``item_id``, ``text``) of a benchmark.

    One row for each document and item that are alike somewhere: doc_id, item_id, first_word
    (from 0) and n_words of the best window, similarity (shared weight of all shingle weight).
    Items of fewer than five words must occur exactly; such everyday phrases need not be copied
    from the benchmark, which ``n_words`` tells. Rows without an id and items without words are
    left out. Repeated rows are found once.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null").select("item_id", word_list(F.col("text")).alias("words")).distinct()
    items = items.withColumn("n_words", F.size("words")).where("n_words > 0").checkpoint()
    alike = _find_alike(docs, items.where(F.col("n_words") >= WIDTH))
    short = items.where(F.col("n_words") < WIDTH)
    if not short.isEmpty():
        alike = alike.unionByName(_find_exactly(docs, short))
    best = F.max(F.struct("similarity", -F.col("first"), "n_words")).alias("best")
    return (
        alike.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", (-F.col("best")["col2"]).alias("first_word"), "best.n_words", "best.similarity")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the whole ``benchmark`` table in the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return find_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))
