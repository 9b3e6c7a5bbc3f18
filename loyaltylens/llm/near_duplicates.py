"""Groups of documents whose word shingles largely agree (Jaccard similarity), exactly.

Documents with the same set of shingles become one node. Each node's shingles are put in one
global order, by how common they are. Two similar sets share one of their rarest shingles, so
only nodes that do are compared:

1. Each node is compared with one other node, that which shares the most, and what links forms
   components. A large group of near copies is settled here by its most typical member.
2. Only pairs from different components that still share a rare shingle are left to compare.

Nodes carry signatures of fixed size, which bound the similarity from above and rule out
almost all pairs before any set is fetched. What remains is compared in a prefix
tree of the ordered sets: sets that begin alike share one partial overlap, and a subtree is
left out as soon as what remains can't reach the similarity asked for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loyaltylens.llm.components import connected_components
from loyaltylens.llm.shingles import shingle_set
from loyaltylens.llm.text import read, utf8_texts
from loyaltylens.session import store

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Sizes of what is broadcast or held by each task. They are fixed for any amount of data, and
# affect speed only.
LEVEL_BITS = 24
SLICES = 256
# Documents that hold a shingle before it counts as common.
COMMON_FROM = 3
FILTER_BITS = 24
TREE_SETS = 512


@dataclass
class _Commonness:
    """How common shingles are. Those from ``counted_below`` on aren't counted, and come last."""

    counted_below: np.uint64
    levels: np.ndarray


def _order(shingles: np.ndarray, commonness: _Commonness) -> np.ndarray:
    """A set's shingles in global order, the rarest first and ties by hash."""
    rank = commonness.levels[(shingles >> np.uint64(16) & np.uint64((1 << LEVEL_BITS) - 1)).astype(np.int64)]
    rank = np.where(shingles < commonness.counted_below, rank, 255)
    return shingles[np.argsort(rank, kind="stable")]


def _signature(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of 64 classes, modulo 256."""
    return np.bincount((shingles & np.uint64(63)).astype(np.int64), minlength=64).astype(np.uint8).tobytes()


def _parities(shingles: np.ndarray) -> list[int]:
    """Whether an odd number of shingles falls in each of 256 classes, as four 64-bit numbers."""
    odd = np.bincount((shingles >> np.uint64(8) & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _node(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _commonness(texts: DataFrame, size: int, percent: int) -> _Commonness:
    """How many documents hold a shingle, counted exactly, on a logarithmic scale.

    A set is looked up by its first few shingles, so only a fixed share of all shingles, chosen
    by hash, has to be counted; it is twice what a set needs. Of these only common ones have a
    level. Where two of them meet in one place of the table, the higher level holds for both.
    """
    counted_below = np.uint64((100 - percent) * 2**64 // 50)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in utf8_texts(batch.column(0)):
                found = shingle_set(data, size)
                yield pa.RecordBatch.from_arrays([pa.array(found[: np.searchsorted(found, counted_below)].view(np.int64))], ["shingle"])

    width = (1 << LEVEL_BITS) // SLICES

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            at, level = batch["place"].to_numpy(), batch["level"].to_numpy().astype(np.uint8)
            for i in np.unique(at // width).tolist():
                here = at // width == i
                np.maximum.at(slices.setdefault(i, np.zeros(width, np.uint8)), at[here] % width, level[here])
        for i, levels in slices.items():
            yield pa.RecordBatch.from_pydict({"slice": [i], "levels": [zlib.compress(levels.tobytes(), 1)]})

    counts = texts.mapInArrow(held, "shingle bigint").groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON_FROM)
    place = F.shiftrightunsigned("shingle", 16).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))
    levels = counts.select(place.alias("place"), F.least(F.rint(6 * F.log2("n")), F.lit(254)).cast("long").alias("level"))
    parts = levels.repartition((F.col("place") / width).cast("long")).mapInArrow(fill, "slice bigint, levels binary").collect()
    found = np.zeros((SLICES, width), np.uint8)
    for i, packed in parts:  # at most one for each slice
        found[i] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return _Commonness(counted_below, found.reshape(-1))


def _nodes(text: Column, size: int, percent: int, commonness: Broadcast) -> Column:
    """A text's node id, number of shingles, signatures, and shingles rare enough to be looked up."""

    @arrow_udf("struct<node:bigint,n:bigint,signature:binary,parities:array<bigint>,rare:array<bigint>>")
    def describe(texts: pa.Array) -> pa.Array:
        ids, counts, signatures, parities, rare = [], [], [], [], []
        for data in utf8_texts(texts):
            found = shingle_set(data, size)
            n = len(found)
            ids.append(_node(found) if n else None)
            counts.append(n)
            signatures.append(_signature(found))
            parities.append(_parities(found))
            # Of any n shingles, so many can be missing in a similar set, and one more can't.
            rare.append(_order(found, commonness.value)[: n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
        longs = pa.list_(pa.int64())
        columns = [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(signatures, pa.binary())]
        columns += [pa.array(parities, longs), pa.array(rare, longs)]
        return pa.StructArray.from_arrays(columns, names=["node", "n", "signature", "parities", "rare"])

    return describe(text)


def _possible(percent: int) -> Column:
    """Whether the sizes and signatures of a pair leave room for the similarity asked for."""

    @arrow_udf("boolean")
    def possible(n_a: pa.Array, n_b: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        total = n_a.to_numpy(zero_copy_only=False) + n_b.to_numpy(zero_copy_only=False)
        table = lambda x: np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, 64)
        apart = table(one) - table(other)
        apart = np.minimum(apart, -apart).sum(axis=1, dtype=np.int64)  # at most the shingles in one set only
        return pa.array(2 * percent * total <= (100 + percent) * (total - apart))

    return possible("n_a", "n_b", "signature_a", "signature_b")


def _needed_filter(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit set for each node, and for few others."""
    place = F.pmod(F.col("node"), F.lit(1 << FILTER_BITS)) + 1
    parts = (
        nodes.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    found = np.zeros((1 << FILTER_BITS) // 8 + 4096, np.uint8)
    for part, bits in parts:
        found[(part - 1) * 4096 : part * 4096] = np.frombuffer(bits, np.uint8)
    return found


def _sets(texts: DataFrame, nodes: DataFrame, size: int, commonness: Broadcast) -> DataFrame:
    """The ordered sets of the given nodes, the most common shingles first."""
    needed = texts.sparkSession.sparkContext.broadcast(_needed_filter(nodes))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies within a task give one set
        for batch in batches:
            ids, sets = [], []
            for data in utf8_texts(batch.column(0)):
                found = shingle_set(data, size)
                if len(found):
                    node = _node(found)
                    place = node % (1 << FILTER_BITS)
                    if node not in done and needed.value[place >> 3] >> (place & 7) & 1:
                        done.add(node)
                        ids.append(node)
                        sets.append(_order(found, commonness.value)[::-1].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    built = texts.mapInArrow(build, "node bigint, shingles array<bigint>").dropDuplicates(["node"])
    return built.join(nodes.select("node").distinct(), "node", "left_semi")


def overlapping(probe: list[int], sets: list[tuple[int, list[int]]], percent: int) -> list[int]:
    """Names of the sets that have the given similarity with ``probe``, all in the same order.

    Sorted, the sets are the branches of a prefix tree from left to right: what a set shares
    with the one before is the path they have in common, and its overlap is known.
    """
    wanted, found = set(probe), []
    overlaps, last, dead = [0], [], None
    for name, own in sorted(sets, key=lambda s: s[1]):
        shared = 0
        for x, y in zip(own, last, strict=False):
            if x != y:
                break
            shared += 1
        if dead is not None and shared >= dead and len(own) <= len(last):
            continue  # the same subtree as a set that fell short in it
        shared = min(shared, len(overlaps) - 1)
        del overlaps[shared + 1 :]
        need = -(-percent * (len(own) + len(probe)) // (100 + percent))
        spare = len(own) - need  # how many of its shingles may be missing
        count, dead = overlaps[-1], None
        for depth in range(shared, len(own)):
            if depth - count > spare:
                dead = depth
                break
            count += own[depth] in wanted
            overlaps.append(count)
        last = own
        if dead is None and count >= need:
            found.append(name)
    return found


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets have the similarity asked for."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pairs of one node follow each other, so its partners fill a tree together. Where
        # they are spread over batches or tasks, each part has a tree of its own.
        for batch in batches:
            a, b = batch["a"].to_pylist(), batch["b"].to_pylist()
            links, start = [], 0
            while start < len(a):
                end = start + 1
                while end < len(a) and a[end] == a[start] and end - start < TREE_SETS:
                    end += 1
                partners = [(b[i], batch["set_b"][i].values.to_pylist()) for i in range(start, end)]
                links += [(a[start], x) for x in overlapping(batch["set_a"][start].values.to_pylist(), partners, percent)]
                start = end
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    with_b = pairs.select("a", "b").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    both = with_b.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def link_sets(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``text_hash``, ``node`` and ``n`` of each row; and the components of linked nodes."""
    context = docs.sparkSession.sparkContext
    texts = docs.select("text").where("text is not null")
    commonness = context.broadcast(_commonness(texts, size, percent))
    described = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _nodes(F.col("text"), size, percent, commonness).alias("d"))
    rows = store(described.select("doc_id", "text_hash", "d.*"))

    nodes = rows.where("n > 0").select("node", "n", "signature").dropDuplicates(["node"])
    looked_up = rows.select("node", F.posexplode("rare").alias("position", "shingle"))
    met = looked_up.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = store(looked_up.join(met.select("shingle"), "shingle").distinct())
    shares = shared.groupBy("node").agg(F.count("*").alias("shares"))
    groups = shared.join(shares, "node").groupBy("shingle").agg(
        F.count("*").alias("size"), F.max(F.struct("shares", "node")).alias("typical")
    )
    shared = store(shared.join(groups.select("shingle", "size", F.col("typical.node").alias("hub")), "shingle"))

    def possible(pairs: DataFrame) -> DataFrame:
        one, other = (nodes.select(*[F.col(c).alias(f"{c}_{x}") for c in nodes.columns]) for x in "ab")
        both = pairs.join(one, F.col("a") == F.col("node_a")).join(other, F.col("b") == F.col("node_b"))
        return both.where(_possible(percent)).select("a", "b")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = store(pairs)
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node")))
        return store(_verify(pairs, _sets(texts, ends, size, commonness), percent))

    stars = shared.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    likely = store(possible(stars))
    best = likely.join(shares.withColumnRenamed("node", "a"), "a").groupBy("b").agg(F.max(F.struct("shares", "a")).alias("hub"))
    links = linked(best.select("hub.a", "b"))
    settled = connected_components(links)

    def apart(pairs: DataFrame) -> DataFrame:
        """The pairs whose ends aren't known to be connected."""
        one, other = (settled.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        both = pairs.join(one, "a", "left").join(other, "b", "left")
        return both.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")

    # A group of two has its one pair in ``likely``; larger groups have more than those with the hub.
    member = shared.where("size > 2").join(settled, "node", "left")
    member = member.select("shingle", "node", F.coalesce("root", "node").alias("root"), "position")
    mixed = member.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    member = store(member.join(mixed.select("shingle"), "shingle", "left_semi"))
    crowded = rows.join(member.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    crowded = crowded.select("node", "n", "rare", *[F.col("parities")[i].alias(f"p{i}") for i in range(4)])
    member = member.join(crowded, "node").withColumns(
        {"before": F.slice("rare", F.lit(1), F.col("position")), "last": F.get("rare", F.col("position") - 1)}
    ).drop("rare")
    member = store(member.select("node", "shingle", *[c for c in member.columns if c not in ("node", "shingle")]))
    one, other = (member.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in member.columns[2:]], F.col("node").alias(x)) for x in "ab")
    odd = sum((F.bit_count(F.col(f"p{i}_a").bitwiseXOR(F.col(f"p{i}_b"))) for i in range(4)), F.lit(0))
    total = F.col("n_a") + F.col("n_b")
    near = 2 * percent * total <= (100 + percent) * (total - odd)
    # What two sets share begins with their first shared shingle, so the rest of both from there on
    # must be long enough. Common shingles stand late in a set's order and seldom pass.
    rest = F.least(F.col("n_a") - F.col("position_a"), F.col("n_b") - F.col("position_b"))
    near = near & ((100 + percent) * rest >= percent * total)
    # A pair meets at the first shingle that both look up, and at no other. Near copies mostly share
    # the one before as well, which is quicker to see.
    near = near & F.coalesce(F.col("last_a") != F.col("last_b"), F.lit(True)) & ~F.arrays_overlap("before_a", "before_b")
    same = one["shingle"] == other["shingle"]
    crossing = one.join(other, same & (F.col("root_a") < F.col("root_b")) & near).select("a", "b").distinct()
    more = linked(apart(likely).union(possible(crossing)).distinct())
    return rows, connected_components(links.union(more))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of linked documents: that with the smallest id.

    Rows without an id go before others, and equal rows leave one. Texts without words all stay.
    """
    rows, roots = link_sets(docs.select("doc_id", "text"), size, percent)
    placed = rows.join(roots, "node", "left").select("doc_id", "text_hash", F.coalesce("root", "node").alias("root"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = placed.where("root is not null").groupBy("root").agg(F.min(place).alias("kept"), F.count("*").alias("rows"))
    kept = store(kept.where("rows > 1").select("root", "kept.doc_id", "kept.text_hash"))
    gone = placed.join(kept.select("root", F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")), "root")
    stays = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    gone = gone.where(~stays).select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct()
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash"))
    left = row.join(gone, same, "left_anti")
    worded = placed.where("root is not null")
    if not worded.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty():
        # Equal rows can't be told apart by a join. Texts without words keep theirs.
        words = F.col("row.text").rlike("[^ \\t-\\r]")
        left = left.where(words).dropDuplicates(["doc_id", "text_hash"]).union(left.where(~F.coalesce(words, F.lit(False))))
    return left.select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct four-word shingles of every document, and the smallest id it is linked with.

    Documents link from a similarity of 0.85. One row per row of ``documents``; equal rows
    link like any others. Documents without words link with nothing. In groups where no row
    has an id, ``component_id`` is missing.
    """
    rows, roots = link_sets(read(spark, data_dir, "documents").select("doc_id", "text"), size=4, percent=85)
    placed = rows.join(roots, "node", "left").select("doc_id", "n", F.coalesce("root", "node").alias("root"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("rows"))
    smallest = store(smallest.where("rows > 1"))  # so that a very large group's rows can be split
    return placed.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )
