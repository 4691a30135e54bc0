"""Exact join of texts whose sets of word shingles are alike, and the groups it forms.

Two texts link when ``100 * |A & B| >= 75 * |A | B|``. The join never compares all pairs:

1. Every set is put in one global order, widely shared shingles last. Two linked sets then
   have a shingle in common among the first quarter of each, so only that part of a set is
   indexed. Equal texts are indexed once per task.
2. Each index list pairs its members, skipping those whose size, or whose position in the
   list, already rules out enough overlap. Lists longer than ``SHORT_LIST`` pair every member
   with one hub only.
3. A set that links has enough of its indexed part in common with other sets. That rules out
   most pairs that only quote the same passage.
   The others are verified on the whole texts, and linked sets form components.
4. What is left are members of one long list in different components. Their overlap with the
   hub bounds their overlap with each other, so most are ruled out from answers already
   computed; the rest are verified as well. No link between components is lost.
5. The links of each set are counted inside its component, where all of them lie. In a large
   component every set is compared with one hub. What two sets each share with the hub bounds what
   they share with each other, which settles most pairs at once, in blocks of sets that are alike
   in this. Only blocks that it leaves open are compared set by set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.shingles import shingle_sets, slices
from spendlens.operators.joins import broadcast_if_small, is_small
from spendlens.operators.ordering import with_positions
from spendlens.session import checkpoint_dir, table_path

# Links need this much of the union in common, in hundredths.
THRESHOLD = 75
# Index lists up to this length pair all their members; longer ones go through a hub.
SHORT_LIST = 16
# So many of the most widely shared shingles are ordered by how many texts have them. Any
# number gives the same result; more of them make index lists shorter.
ORDERED_SHINGLES = 200_000
# Components are compared in blocks of about so many sets.
BLOCK_SETS = 256
# A set that is compared with more others than this is copied, once for each so many.
HUB_PAIRS = 200
# A shingle is reported as shared once it occurs in so many texts of one batch.
SHARED_IN_BATCH = 3

_MATRIX_COLUMNS = 4096
_PAIR_COLUMNS = ["token", "a", "b", "size_a", "size_b", "reach_b"]


def _shared_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most widely shared shingles, sorted, and in how many texts they were seen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(0)))
            shingles, texts_with = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            shared = texts_with >= SHARED_IN_BATCH
            yield pa.record_batch([shingles[shared].view(np.int64), texts_with[shared]], names=["shingle", "texts"])

    top = (
        texts.select("text")
        .mapInArrow(count, "shingle long, texts long")
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .orderBy(F.desc("texts"), "shingle")
        .limit(ORDERED_SHINGLES)
        .toPandas()
    )
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["texts"].to_numpy(np.int64)[order]


def _postings(texts: DataFrame, shared: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """An index row for each shingle in the leading part of each set: token, set, size, position."""
    broadcast = texts.sparkSession.sparkContext.broadcast(shared)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequency = broadcast.value
        known, frequency = np.append(known, np.uint64(2**64 - 1)), np.append(frequency, 0)
        seen: set[int] = set()
        for batch in slices(batches):
            nodes = batch.column(0).to_numpy()
            parts = []
            for node, shingles in zip(nodes.tolist(), shingle_sets(batch.column(1)), strict=True):
                if node in seen or not len(shingles):
                    continue
                seen.add(node)
                at = np.searchsorted(known[:-1], shingles)
                order = np.argsort(np.where(known[at] == shingles, frequency[at], 0), kind="stable")
                n = len(shingles)
                first = shingles[order[: n - (THRESHOLD * n + 99) // 100 + 1]]
                parts.append((first, node, n))
            if parts:
                lengths = [len(p[0]) for p in parts]
                yield pa.record_batch(
                    [
                        np.concatenate([p[0] for p in parts]).view(np.int64),
                        np.repeat(np.array([p[1] for p in parts], np.int64), lengths),
                        np.repeat(np.array([p[2] for p in parts], np.int32), lengths),
                        np.concatenate([np.arange(k, dtype=np.int32) for k in lengths]),
                    ],
                    names=["token", "node", "size", "position"],
                )

    return texts.select("node", "text").mapInArrow(index, "token long, node long, size int, position int")


def _needed(total: np.ndarray) -> np.ndarray:
    """The least overlap with which two sets of ``total`` members together can link."""
    return -(-THRESHOLD * total // (100 + THRESHOLD))


def _short_pairs(lists: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Rows like those of ``_star``, with token 0, for the pairs in short lists that may link.

    A row of a set with itself tells in how many of these lists it has company.
    """
    starts = np.cumsum(lengths) - lengths
    shared = lists[:, np.repeat(lengths > 1, lengths)]
    nodes, first, times = np.unique(shared[1], return_index=True, return_counts=True)
    sizes = shared[2, first]
    found = [np.stack([np.zeros_like(nodes), nodes, nodes, sizes, sizes, times])]
    for length in np.unique(lengths[lengths > 1]):
        rows = starts[lengths == length][:, None] + np.arange(length)
        left, right = np.triu_indices(length, 1)
        a, b = lists[:, rows[:, left].ravel()], lists[:, rows[:, right].ravel()]
        possible = np.minimum(a[2] - a[3], b[2] - b[3]) >= _needed(a[2] + b[2])
        swap = a[1] > b[1]
        a, b = np.where(swap, b, a)[:, possible], np.where(swap, a, b)[:, possible]
        found.append(np.stack([np.zeros_like(a[1]), a[1], b[1], a[2], b[2], b[2]]))
    return found


def _pair_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each index list; rows come sorted by token, position and set.

    A long list gives one row for each member, with its token and the hub as ``a``. The hub is
    the set with the earliest position: the fewer shingles of its own a text has, the closer it
    is to the common origin of edited copies. A set's own size is passed on as a row with itself,
    from its first position. At most one short list is kept between batches.
    """
    kept = np.zeros((4, 0), np.int64)
    long_token, hub, last = None, None, None
    for batch in batches:
        rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
        sizes = rows[:, rows[3] == 0]
        out = [np.stack([np.zeros_like(sizes[1]), *sizes[[1, 1, 2, 2]], np.zeros_like(sizes[1])])]
        if long_token is not None:
            more = int(np.searchsorted(rows[0] != long_token, True)) if rows[0, -1] != long_token else rows.shape[1]
            out.append(_star(rows[:, :more], hub))
            rows = rows[:, more:]
        rows = np.concatenate([kept, rows], axis=1)
        if rows.shape[1]:
            repeated = np.zeros(rows.shape[1], bool)
            repeated[1:] = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
            rows = rows[:, ~repeated]
            starts = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
            lengths = np.diff(starts, append=rows.shape[1])
            long_token = None
            last = starts[-1]
            for s, n in zip(starts[lengths > SHORT_LIST], lengths[lengths > SHORT_LIST], strict=True):
                members = rows[:, s : s + n]
                out.append(_star(members, members[:, 0]))
                if s == last:
                    long_token, hub = members[0, 0], members[:, 0]
            kept = rows[:, last:] if long_token is None else rows[:, :0]
            done = (lengths <= SHORT_LIST) & (starts < last)
            out += _short_pairs(rows[:, np.repeat(done, lengths)], lengths[done])
        yield _pair_batch(out)
    if kept.shape[1]:
        yield _pair_batch(_short_pairs(kept, np.array([kept.shape[1]])))


def _star(members: np.ndarray, hub: np.ndarray) -> np.ndarray:
    """Rows token, hub, member, their sizes and how much of the member lies from the token on."""
    hubs = np.repeat(hub[:, None], members.shape[1], axis=1)
    return np.stack([members[0], hubs[1], members[1], hubs[2], members[2], members[2] - members[3]])


def _pair_batch(parts: list[np.ndarray]) -> pa.RecordBatch:
    rows = np.concatenate([np.zeros((len(_PAIR_COLUMNS), 0), np.int64), *parts], axis=1)
    if rows.shape[1]:  # texts that are alike meet in many lists
        rows = rows[:, np.lexsort(rows)]
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]
    return pa.record_batch(list(rows), names=_PAIR_COLUMNS)


def _count_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The exact overlap of the two texts in each row; rows with the same ``a`` follow each other."""
    kept_for, kept = None, None
    for batch in batches:
        a, b = batch.column(0), batch.column(1)
        overlap = np.zeros(len(a), np.int64)
        keys = a.to_numpy()
        changes = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
        lefts = shingle_sets(batch.column(2).filter(pa.array(changes)))
        for i, right in enumerate(shingle_sets(batch.column(3))):
            if changes[i]:
                left = next(lefts)
                kept_for, kept = keys[i], left
            both = np.sort(np.concatenate([kept, right]))
            overlap[i] = np.count_nonzero(both[1:] == both[:-1])
        yield pa.record_batch([a, b, pa.array(overlap)], names=["a", "b", "overlap"])


def _paired_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text) of ``docs``, each text once, for all nodes in ``pairs``.

    As long as those nodes are few enough to broadcast, no other text is shuffled.
    """
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().checkpoint()
    if is_small(nodes):
        docs = docs.join(F.broadcast(nodes), "node", "left_semi")
    return docs.groupBy("node").agg(F.first("text").alias("text"))


def _verify(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (a, b, size_a, size_b) with their overlap and whether they link."""
    texts = _paired_texts(pairs, docs)
    # the pairs of a hub are dealt to several tasks, each with a copy of its text
    paired = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HUB_PAIRS)
    parts = broadcast_if_small(paired.select("a", F.ceil(F.col("n") / HUB_PAIRS).cast("int").alias("parts")).checkpoint())
    several = F.coalesce("parts", F.lit(1))
    dealt = pairs.select("a", "b").join(parts, "a", "left").withColumn("part", F.pmod(F.hash("b"), several)).drop("parts")
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")).join(parts, "a", "left")
    left = left.withColumn("part", F.explode(F.sequence(F.lit(0), several - 1))).drop("parts")
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = dealt.join(right, "b").join(left, ["a", "part"]).select("a", "b", "text_a", "text_b")
    counted = both.mapInArrow(_count_overlap, "a long, b long, overlap long")
    union = F.col("size_a") + F.col("size_b") - F.col("overlap")
    return pairs.join(counted, ["a", "b"]).withColumn("linked", F.col("overlap") * 100 >= union * THRESHOLD)


def _may_link(size_a: Column, size_b: Column, company_a: Column, company_b: Column) -> Column:
    """Whether two sets may link, by how many shingles of their indexed parts others have too.

    Take the set whose indexed part ends first in the global order. What it shares from there
    on lies in the rest of it; what it shares before lies in both indexed parts.
    """
    rest = F.floor((F.greatest(size_a, size_b) * THRESHOLD + 99) / 100) - 1
    overlap = F.least(company_a, company_b) + rest
    return overlap * (100 + THRESHOLD) >= (size_a + size_b) * THRESHOLD


def _unsettled_pairs(members: DataFrame) -> DataFrame:
    """Pairs of a long list's members in different components that may still link.

    ``members``: token, node, component, size, company (see ``_may_link``), shared and rest (how many shingles the list's hub
    has and lacks; the whole size where that isn't known), reach (how many lie from the token
    on). Two members share at most the smaller ``shared`` plus the smaller ``rest``. In the list
    of the first token that both have they share at most the smaller ``reach``. Those bounds
    are taken for whole components first, and for members only where they leave a doubt.
    """
    parts = members.groupBy("token", "component").agg(
        F.min("size").alias("low"),
        F.max("size").alias("high"),
        F.max("shared").alias("shared"),
        F.max("rest").alias("rest"),
        F.max("reach").alias("reach"),
        F.max("company").alias("company"),
    )
    mixed = parts.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token")
    parts = parts.join(mixed, "token", "left_semi")

    def may_link(shared_a, shared_b, rest_a, rest_b, reach_a, reach_b, low_a, low_b):
        bound = F.least(F.least(shared_a, shared_b) + F.least(rest_a, rest_b), reach_a, reach_b)
        return bound * (100 + THRESHOLD) >= (low_a + low_b) * THRESHOLD

    p, q = parts.alias("p"), parts.alias("q")
    close = p.join(
        q,
        (F.col("p.token") == F.col("q.token"))
        & (F.col("p.component") < F.col("q.component"))
        & (F.col("p.high") * 100 >= F.col("q.low") * THRESHOLD)
        & (F.col("q.high") * 100 >= F.col("p.low") * THRESHOLD)
        & may_link(*[F.col(f"{s}.{c}") for c in ("shared", "rest", "reach", "low") for s in "pq"])
        & (
            (F.col("p.low") < F.col("p.high"))
            | (F.col("q.low") < F.col("q.high"))
            | _may_link(*[F.col(f"{s}.{c}") for c in ("low", "company") for s in "pq"])
        ),
    ).select(
        "p.token",
        F.col("p.component").alias("component"),
        F.col("q.component").alias("other"),
        *[F.col(f"q.{c}").alias(f"other_{c}") for c in ("shared", "rest", "reach", "low")],
    )
    bounds = ("shared", "rest", "reach", "size", "company")
    to_other = [("shared", "other_shared"), ("rest", "other_rest"), ("reach", "other_reach"), ("size", "other_low")]
    one = close.join(members, ["token", "component"]).where(may_link(*[F.col(c) for pair in to_other for c in pair]))
    one = one.select(
        "token", F.col("other").alias("component"), *[F.col(c).alias(f"{c}_a") for c in ("node", *bounds)]
    )
    pairs = one.join(members, ["token", "component"]).where(
        may_link(*[F.col(c) for bound in bounds[:4] for c in (f"{bound}_a", bound)])
        & _may_link(*[F.col(c) for c in ("size_a", "size", "company_a", "company")])
        & (F.least("size_a", "size") * 100 >= F.greatest("size_a", "size") * THRESHOLD)
    )
    return pairs.select(
        F.col("node_a").alias("a"), F.col("node").alias("b"), "size_a", F.col("size").alias("size_b")
    ).distinct()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right``."""
    sets = [*left, *right]
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(column[-1]) + 1, _MATRIX_COLUMNS):
        low, high = np.searchsorted(column, [start, start + _MATRIX_COLUMNS])
        has = np.zeros((len(sets), min(_MATRIX_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        has[row[low:high], column[low:high] - start] = 1
        overlap += (has[: len(left)] @ has[len(left) :].T).astype(np.int64)
    return overlap


def _block_links(nodes: list[int], in_left: list[bool], sets: list[np.ndarray], same: bool) -> pa.RecordBatch:
    """The links between two blocks, or inside one (``same``), of each set."""
    left = [i for i, first in enumerate(in_left) if first]
    right = left if same else [i for i, first in enumerate(in_left) if not first]
    counts = np.zeros(len(nodes), np.int64)
    if left and right:
        overlap = _overlaps([sets[i] for i in left], [sets[i] for i in right])
        size = np.array([len(s) for s in sets])
        linked = overlap * 100 >= (size[left][:, None] + size[right] - overlap) * THRESHOLD
        counts[left] = linked.sum(axis=1) - same  # but for each set with itself
        if not same:
            counts[right] = linked.sum(axis=0)
    return pa.record_batch([pa.array(nodes, pa.int64()), counts], names=["node", "n_links"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links by set; rows text, node, component, low, high, block come sorted by component, low and high."""
    key, nodes, in_left, sets = None, [], [], []
    for batch in slices(batches):
        columns = [batch.column(i).to_pylist() for i in range(1, 6)]
        for node, component, low, high, block, shingles in zip(*columns, shingle_sets(batch.column(0)), strict=True):
            if key != (component, low, high):
                if nodes:
                    yield _block_links(nodes, in_left, sets, key[1] == key[2])
                key, nodes, in_left, sets = (component, low, high), [], [], []
            nodes.append(node)
            in_left.append(block == low)
            sets.append(shingles)
    if nodes:
        yield _block_links(nodes, in_left, sets, key[1] == key[2])


def _hub_overlaps(members: DataFrame, links: DataFrame, sizes: DataFrame, docs: DataFrame) -> DataFrame:
    """``members`` (component, node) with their size, what they share with the hub, and its size.

    A component's hub is the set with the most links known so far.
    """
    ends = links.select(F.col("a").alias("node")).union(links.select("b"))
    degrees = ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree")).join(members, "node")
    hubs = degrees.groupBy("component").agg(F.max_by("node", F.struct("degree", "node")).alias("a"))
    hubs = hubs.join(sizes.select(F.col("node").alias("a"), F.col("size").alias("size_a")), "a").checkpoint()
    pairs = members.join(sizes.select("node", "size"), "node").join(F.broadcast(hubs) if is_small(hubs) else hubs, "component")
    pairs = pairs.withColumnsRenamed({"node": "b", "size": "size_b"}).checkpoint()
    counted = _verify(pairs.where("a != b"), docs).select(*pairs.columns, "overlap")
    counted = counted.unionByName(pairs.where("a = b").withColumn("overlap", F.col("size_b")))
    return counted.select(
        "component", F.col("b").alias("node"), F.col("size_b").alias("size"), F.col("overlap").alias("shared"),
        F.col("size_a").alias("hub_size"),
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Each two blocks of a component: component, low, high, and whether all their sets link.

    ``members`` has component, block, size, shared and hub_size. ``linked`` is null where only a
    comparison can tell.
    """
    extra = F.col("size") - F.col("shared")
    blocks = members.groupBy("component", "block").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("hub_size").alias("hub"),
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("size", "shared") for f in (F.min, F.max)],
        F.max(extra).alias("max_extra"),
    )
    p, q = blocks.alias("p"), blocks.alias("q")
    both = lambda name: (F.col(f"p.{name}"), F.col(f"q.{name}"))
    total = lambda name: F.col(f"p.{name}") + F.col(f"q.{name}")
    least = total("min_shared") - F.col("p.hub")
    most = F.least(*both("max_shared")) + F.least(*both("max_extra"))
    all_link = least * (100 + THRESHOLD) >= total("max_size") * THRESHOLD
    none_links = most * (100 + THRESHOLD) < total("min_size") * THRESHOLD
    same = (F.col("p.component") == F.col("q.component")) & (F.col("p.block") <= F.col("q.block"))
    return p.join(q, same).select(
        "p.component",
        F.col("p.block").alias("low"),
        F.col("q.block").alias("high"),
        F.col("p.n").alias("n_low"),
        F.col("q.n").alias("n_high"),
        F.when(all_link, True).when(none_links, False).alias("linked"),
    )


def _count_links(components: DataFrame, docs: DataFrame, sizes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, n_links) of every set in a component; the two sets of a pair have one link each."""
    roots = components.select(F.col("component").alias("node"), "component")
    members = components.select("node", "component").union(roots).distinct()
    counted = members.groupBy("component").agg(F.count("node").alias("members"))
    members = members.join(counted, "component").checkpoint()
    pairs = members.where("members = 2").select("node", F.lit(1).cast("long").alias("n_links"))
    whole = members.where((F.col("members") > 2) & (F.col("members") <= BLOCK_SETS))
    compared = whole.select("node", "component", *[F.lit(0).cast("long").alias(c) for c in ("low", "high", "block")])
    large = members.where(F.col("members") > BLOCK_SETS).select("component", "node")
    if not large.isEmpty():
        by_hub = _hub_overlaps(large, links, sizes, docs)
        placed = with_positions(by_hub, [F.col(c) for c in ("component", "shared", "size", "node")])
        placed = placed.withColumn("block", F.floor((F.col("position") - 1) / BLOCK_SETS)).checkpoint()
        block_pairs = _block_pairs(placed).checkpoint()
        settled = block_pairs.where("linked")
        own = F.when(F.col("low") == F.col("high"), 1).otherwise(0)
        sides = settled.select("component", F.col("low").alias("block"), (F.col("n_high") - own).alias("n_links")).union(
            settled.where("low != high").select("component", "high", "n_low")
        )
        sides = sides.groupBy("component", "block").agg(F.sum("n_links").alias("n_links"))
        pairs = pairs.union(placed.join(sides, ["component", "block"]).select("node", "n_links"))
        unsettled = block_pairs.where("linked IS NULL").select("component", "low", "high")
        in_pair = unsettled.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
        opened = placed.select("component", "block", "node").join(in_pair, ["component", "block"])
        compared = compared.union(opened.select("node", "component", "low", "high", "block")).checkpoint()
    texts = _paired_texts(compared.select(F.col("node").alias("a"), F.col("node").alias("b")), docs)
    compared = (
        compared.join(texts, "node")
        .select("text", "node", "component", "low", "high", "block")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
        .mapInArrow(_compare_blocks, "node long, n_links long")
    )
    return compared.union(pairs).groupBy("node").agg(F.sum("n_links").alias("n_links"))


def link_similar(docs: DataFrame, count_links: bool = True) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that links connect, directly or through others.

    One row for each input row: doc_id, n_shingles (size of its set), n_links (different texts
    it links with; left out without ``count_links``), component_id (the smallest doc_id of its
    group). A text that is null or has no words links with nothing and is its own group. Rows
    without a doc_id take part, but never name a group; if all of a group lack one, its
    component_id is null. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.xxhash64("text").alias("node"), "text")
    found = (
        _postings(docs, _shared_shingles(docs))
        .repartition("token")
        .sortWithinPartitions("token", "position", "node")
        .mapInArrow(_pair_members, ", ".join(f"{name} long" for name in _PAIR_COLUMNS))
        .checkpoint()
    )
    sizes = (
        found.where("token != 0 or a = b")
        .groupBy(F.col("b").alias("node"))
        .agg(
            F.max("size_b").alias("size"),
            F.sum(F.when(F.col("token") == 0, F.col("reach_b")).otherwise(1)).alias("company"),
        )
        .checkpoint()
    )
    enough = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * THRESHOLD
    pairs = found.where(enough & (F.col("a") != F.col("b"))).select("a", "b", "size_a", "size_b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("node").alias(side), F.col("company").alias(f"company_{side}")), side)
    pairs = pairs.where(_may_link(*[F.col(f"{c}_{side}") for c in ("size", "company") for side in "ab"]))
    first = _verify(pairs.select("a", "b", "size_a", "size_b").checkpoint(), docs).checkpoint()
    components = connected_components(first.where("linked").select("a", "b"))

    overlap = F.when(F.col("a") == F.col("node"), F.col("size")).otherwise(F.col("overlap"))
    members = (
        found.where("token != 0")
        .select("token", "a", F.col("b").alias("node"), F.col("size_b").alias("size"), F.col("reach_b").alias("reach"))
        .join(first.select("a", F.col("b").alias("node"), "overlap"), ["a", "node"], "left")
        .join(components, "node", "left")
        .join(sizes.select("node", "company"), "node")
        .select(
            "token",
            "node",
            F.coalesce("component", "node").alias("component"),
            "size",
            "company",
            F.coalesce(overlap, "size").alias("shared"),
            F.coalesce(F.col("size") - overlap, "size").alias("rest"),
            "reach",
        )
        .checkpoint()
    )
    links = first.where("linked").select("a", "b")
    unsettled = _unsettled_pairs(members).checkpoint()
    if not unsettled.isEmpty():
        links = links.union(_verify(unsettled, docs).where("linked").select("a", "b")).checkpoint()
        components = connected_components(links)
    labelled = _label(docs.select("doc_id", "node"), sizes, components)
    if not count_links:
        return labelled.drop("node")
    return labelled.join(_count_links(components, docs, sizes, links), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id"
    )


def _label(docs: DataFrame, sizes: DataFrame, components: DataFrame) -> DataFrame:
    """Name each component by its smallest doc_id and give every document its row."""
    nodes = (
        docs.groupBy("node")
        .agg(F.min("doc_id").alias("smallest"))
        .join(sizes, "node")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    names = nodes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = nodes.join(names, "component").select("node", "size", "component_id")
    return docs.join(named, "node", "left").select(
        "node",
        "doc_id",
        F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"),
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``link_similar`` over the whole ``documents`` table."""
    return link_similar(spark.read.parquet(table_path(folder, "documents")))
