"""Group near-duplicate documents: MinHash bands, verified links, connected components.

Documents with equal shingle sets form a class, and only one of each goes on. Minima of many
universal hash functions are banded; documents that agree in a whole band share a bucket. No
bucket is expanded into all its pairs: its members are first compared with the smallest one, then with
the one in the middle of the group. Only members that end up in another component than that one are
compared with others, and only where the shingles they hold in common with anyone could reach the
threshold. So a group of thousands of near copies costs a few comparisons each, and no link is lost.

Candidates are checked on their signatures, then on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from marketlens.llm.columns import saved
from marketlens.llm.shingles import CHUNK_BYTES, mixed, shingle_sets
from marketlens.llm.tokens import text_chunks

#: Size of the filter on candidate documents, in bits.
SLOTS = 1 << 26
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


@dataclass(frozen=True)
class Likeness:
    """Documents link at ``percent`` Jaccard likeness of their ``words``-word shingle sets.

    With 42 bands of 6 minima, a pair at 80 percent is missed with a probability of 3 in a million. The
    signature may fall short of the threshold by ``slack``, five standard deviations. A shingle that at most ``rare`` documents
    hold is cheap to look up by itself; the value affects the time, not the result.
    """

    words: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    slack: float = 0.13
    rare: int = 64
    seed: int = 42


def sketches(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    """Shingle count, set identity, band keys and signature of each document; no bands without words."""
    draw = np.random.default_rng(like.seed)
    k = like.bands * like.rows
    scale, shift = draw.integers(0, 2**31, k, np.uint32) * np.uint32(2) + np.uint32(1), draw.integers(0, 2**32, k, np.uint32)
    for batch in batches:
        for docs in text_chunks(batch, "text", CHUNK_BYTES):
            sets = shingle_sets(docs.column("text"), like.words)
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)])
            starts = (np.cumsum(sizes) - sizes)[filled]
            minima, identity = np.zeros((len(sets), k), np.uint32), np.zeros((2, len(sets)), np.uint64)
            if len(filled):
                short = (values >> np.uint64(32)).astype(np.uint32)
                for i in range(k):
                    minima[filled, i] = np.minimum.reduceat(short * scale[i] + shift[i], starts)
                for i in (0, 1):
                    identity[i, filled] = np.add.reduceat(mixed(values, i + 1), starts)
            keys = np.arange(1, like.bands + 1, dtype=np.uint64) * np.ones((len(sets), 1), np.uint64)
            for i in range(like.rows):
                keys = mixed(keys + minima[:, i::like.rows])
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * like.bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [docs.column("doc_id"), pa.array(sizes, pa.int64()), *[pa.array(x.view(np.int64)) for x in identity],
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].ravel().view(np.int64))),
                 pa.array([row.tobytes() for row in minima.astype(np.uint8)], pa.binary())],
                [c.split()[0] for c in SKETCH.split(", ")])


def _sets(batches: Iterator[pa.RecordBatch], words: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The full shingle sets of the documents whose slot is set in ``wanted``."""
    for batch in batches:
        slot = batch.column("slot").to_numpy()
        batch = batch.filter(pa.array(wanted[slot // 8] >> (slot % 8).astype(np.uint8) & 1 == 1))
        for docs in text_chunks(batch, "text", CHUNK_BYTES):
            sets = [s.tobytes() for s in shingle_sets(docs.column("text"), words)]
            yield pa.RecordBatch.from_arrays([docs.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _slots(ids: DataFrame) -> np.ndarray:
    """A bit for each of SLOTS hash values, set where an id falls: 8 MB whatever the number of ids."""
    # The bitmap functions count from 1, in parts of 4096 bytes.
    value = _slot() + 1
    parts = ids.groupBy(F.bitmap_bucket_number(value).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    bits = np.zeros(SLOTS // 8, np.uint8)
    for part, data in parts.collect():
        bits[(part - 1) * 4096:part * 4096] = np.frombuffer(data, np.uint8)
    return bits


def _slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))


def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal minima in two signatures."""
    return pa.array([float(np.mean(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8))) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two sets share."""
    return pa.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                     for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set."""
    for batch in batches:
        for row in batch.to_pylist():
            shingles = np.frombuffer(row["shingles"], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), row["doc_id"])), pa.array(shingles)], ["doc_id", "shingle"])


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles`` (the whole set) of the documents in ``ids``, and of a few others.

    A fixed-size filter picks the texts where they are read, so no text is shuffled.
    """
    wanted = _slots(ids)
    sets = docs.select("doc_id", "text", _slot().alias("slot")).mapInArrow(lambda b: _sets(b, words, wanted), "doc_id long, shingles binary")
    return saved(sets, "near_sets").dropDuplicates(["doc_id"])


def rare_shingles(members: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """``doc_id``, ``shingle`` and ``holders`` of the shingles that at most ``like.rare`` of the members hold."""
    single = saved(full_sets(docs, members.select("doc_id"), like.words).mapInArrow(_single, "doc_id long, shingle long"), "near_single")
    holders = single.groupBy("shingle").agg(F.count("*").alias("holders")).filter(F.col("holders") <= like.rare)
    return saved(single.join(holders, "shingle").select("doc_id", "shingle", "holders"), "near_rare")


def with_common(members: DataFrame, rare: DataFrame, like: Likeness) -> DataFrame:
    """Adds ``common``, the number of a document's shingles that are not rare.

    Two documents share at most the smaller ``common`` of both, and the rare shingles that both hold. Documents
    with too many shingles that nobody else holds can link with none and are left out.
    """
    counts = rare.groupBy("doc_id").agg(F.count("*").alias("rare"), F.count_if(F.col("holders") == 1).alias("own"))
    found = members.join(counts, "doc_id", "left").fillna(0, ["rare", "own"])
    able = 100 * (F.col("n_shingles") - F.col("own")) >= like.percent * F.col("n_shingles")
    return found.filter(able).withColumn("common", F.col("n_shingles") - F.col("rare")).drop("rare", "own")


def verified(pairs: DataFrame, docs: DataFrame, sketched: DataFrame, like: Likeness) -> DataFrame:
    """The candidate ``pairs`` (u, v) that reach the threshold, first by signature, then on the full sets."""
    one = sketched.select("doc_id", "n_shingles", "signature")
    side = lambda frame, name: frame.select(*[F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in frame.columns])
    small, large = F.least("n_shingles_u", "n_shingles_v"), F.greatest("n_shingles_u", "n_shingles_v")
    agree = F.arrow_udf(_agreement, DoubleType())("signature_u", "signature_v")
    near = saved(pairs.join(side(one, "u"), "u").join(side(one, "v"), "v").filter(100 * small >= like.percent * large)
                 .filter(agree >= like.percent / 100 - like.slack).select("u", "v", "n_shingles_u", "n_shingles_v"), "near_candidates")
    sets = full_sets(docs, near.select(F.col("u").alias("doc_id")).union(near.select("v")), like.words)
    both = near.join(side(sets, "u"), "u").join(side(sets, "v"), "v").withColumn(
        "shared", F.arrow_udf(_shared, LongType())("shingles_u", "shingles_v"))
    union = F.col("n_shingles_u") + F.col("n_shingles_v") - F.col("shared")
    return saved(both.filter(100 * F.col("shared") >= like.percent * union).select("u", "v"), "near_links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node of ``links`` (u, v).

    Large-star and small-star alternate until the links are stars around the smallest nodes.
    """
    state = lambda edges: edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    edges = saved(links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    before, now = None, state(edges)
    while now != before:
        around = edges.union(edges.select("v", "u"))
        lowest = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = around.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u != v").union(lowest)
        edges = saved(small.distinct(), "components")
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _placed(members: DataFrame, groups: DataFrame, leader: str) -> DataFrame:
    """Adds the components of each member (``c``) and of its bucket's ``leader`` (``f``)."""
    component = lambda node, name: groups.select(F.col("node").alias(node), F.col("component").alias(name))
    found = members.join(component("doc_id", "c"), "doc_id", "left").join(component(leader, "f"), leader, "left")
    return found.select(*members.columns, F.coalesce("c", "doc_id").alias("c"), F.coalesce("f", leader).alias("f"))


def near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """The near-duplicate component of every row of ``docs``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (whether the row is that document). A text without words links with nothing. Rows without an id
    are compared with nothing: their component is null and they are kept. Rows that share an id share a
    component, and all of them are kept if it is theirs. Other columns are ignored; an empty table gives an
    empty table.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = saved(texts.mapInArrow(lambda b: sketches(b, like), SKETCH), "near_sketches")
    named = sketched.filter("doc_id is not null and n_shingles > 0")
    classes = saved(named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")), "near_classes")
    ones = saved(named.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near_ones")

    banded = ones.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    members = saved(banded.join(shared.select("band", "first"), "band"), "near_buckets")
    stars = members.filter("doc_id != first").select(F.col("doc_id").alias("u"), F.col("first").alias("v")).distinct()
    links = verified(stars, texts, ones, like)
    groups = saved(connected_components(links), "near_groups")

    # What is still apart from its bucket's first member may link to any other member. The member with the
    # fewest rare shingles is in the middle of a group of copies, so it is the next that all are compared with.
    open_bands = _placed(members, groups, "first").filter("c != f").select("band").distinct()
    left = saved(members.join(open_bands, "band", "left_semi"), "near_open")
    rare = rare_shingles(left, texts, like)
    central = F.struct(F.col("common") / F.col("n_shingles"), -F.col("doc_id"))
    left = saved(with_common(left, rare, like), "near_common")
    left = left.join(left.groupBy("band").agg(F.max_by("doc_id", central).alias("centre")), "band")
    stars = _placed(left, groups, "centre").filter("c != f and doc_id != first and centre != first")
    links = links.union(verified(stars.select(F.col("doc_id").alias("u"), F.col("centre").alias("v")).distinct(), texts, ones, like))
    groups = saved(connected_components(links), "near_groups")

    # Pairs that share no rare shingle come from the buckets, the others from the few holders of each such shingle.
    rest = saved(_placed(left, groups, "centre").filter("doc_id != first and doc_id != centre"), "near_placed")
    side = lambda rows, name, key: rows.select(key, F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("c", "f", "n_shingles", "common")])
    size, common = F.col("n_shingles_u") + F.col("n_shingles_v"), F.least("common_u", "common_v")
    reaches = lambda shared: 100 * shared >= like.percent * (size - shared)
    # What two documents share is at most the mean of their common shingles, so one of them must hold enough for its
    # own size. Pages of one template that all fall short of this are not paired at all.
    enough = (100 + like.percent) * F.col("common") >= 2 * like.percent * F.col("n_shingles")
    joined = lambda u, v: side(rest.filter("c != f").filter(u), "u", "band").join(side(rest.filter(v), "v", "band"), "band")
    plain = joined(enough, F.lit(True)).union(joined(~enough, enough)).filter(
        reaches(common) & F.expr("c_u != c_v and (c_v = f_v or u < v)"))
    held = rare.filter("holders > 1").join(rest.dropDuplicates(["doc_id"]), "doc_id")
    both = side(held, "u", "shingle").join(side(held, "v", "shingle"), "shingle").filter("u < v and c_u != c_v")
    both = both.groupBy("u", "v").agg(F.count("*").alias("n"), F.first(size).alias("size"), F.first(common).alias("common"))
    size, shared = F.col("size"), F.col("common") + F.col("n")
    others = plain.select("u", "v").union(both.filter(100 * shared >= like.percent * (size - shared)).select("u", "v"))
    more = verified(others.distinct(), texts, ones, like)
    groups = saved(connected_components(links.union(more)), "near_groups")

    copies = classes.filter("copies > 1").select("set_a", "set_b", "class_id")
    found = sketched.join(copies, ["set_a", "set_b"], "left").withColumn("node", F.coalesce("class_id", "doc_id"))
    found = found.join(groups, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"),
                        F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"))
