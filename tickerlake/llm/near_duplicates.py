"""Near-duplicate documents by weighted minimum hashing of their word shingles.

A text is the multiset of its runs of five words; two texts are near duplicates when their
multisets overlap by 0.8 or more (shared over joint size, repeats counted). Signatures come
from Poisson processes: each shingle sends points over its weight, which is cut into ranges
that double in length, and every register keeps its earliest point. Two registers agree with
a chance equal to the overlap. Bands of registers propose pairs, and the multisets decide.

Equal texts are one node from the start. In each bucket of a band, nodes are compared with the
bucket's most popular node, the one that meets most others in all its buckets; of a text and
its altered copies, that is the text itself. Then every node meets the most popular members of
up to four other classes in each of its buckets. So a group of n copies costs a multiple of n
comparisons, not of its pairs. Last, all texts that
share a bucket but are still in different classes are compared, unless an exact bound on their
overlap rules it out: from the shingles that they have in common with any text, and from short
sketches, which differ in no more bits than the sets differ in members. So no link between two
texts with a bucket in common is lost, and few sets are sent to be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components, kept
from tickerlake.llm.words import TextSlice, mix, text_slices, windows
from tickerlake.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_REGISTERS = 5
CLASSES_MET = 4
SKETCH_WORDS = 16
#: Texts are worked on in slices of this size, which bounds what a task holds besides them.
SLICE_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def shingles(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (text, shingle hash, times it occurs)."""
    starts, ends, firsts = part.words()
    at, runs = windows(part.hashes(starts, ends), firsts, SHINGLE_WORDS, short=True)
    owner = np.searchsorted(firsts, at, side="right") - 1
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], runs[at], np.diff(np.append(at, len(runs)))


def signatures(owner: np.ndarray, items: np.ndarray, weights: np.ndarray, n: int,
               registers: int) -> np.ndarray:
    """For each of n multisets, the earliest point in each register (infinite if empty).

    The weight of an item is cut into ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on. Each
    range has its own process with a rate equal to its length; a point counts if its place in
    the range lies below the weight. A process ends once it is later than all registers.
    """
    earliest = np.full(n * registers, np.inf)
    streams = [(owner, items, np.zeros(len(items)), np.ones(len(items)), weights)]
    low = 1
    while (more := weights > low).any():
        streams.append((owner[more], items[more] + np.uint64(low * int(_STEP) % 2 ** 64),
                        np.full(more.sum(), float(low)), np.full(more.sum(), float(low)),
                        weights[more]))
        low *= 2
    owner, state, floor, length, weight = map(np.concatenate, zip(*streams))
    state, time = mix(state), np.zeros(len(owner))
    while len(owner):
        state = state + _STEP
        draw = mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / length
        place = mix(draw ^ _STEP)
        register = ((place >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(int)
        level = floor + np.floor((place & _LOW).astype(float) * 2.0 ** -32 * length)
        at = owner * registers + register
        counts = (level < weight) & (time < earliest[at])
        np.minimum.at(earliest, at[counts], time[counts])
        texts, which = np.unique(owner, return_inverse=True)
        latest = earliest.reshape(n, registers)[texts].max(axis=1)
        going = time < latest[which]
        owner, state, floor, length, weight, time = (
            v[going] for v in (owner, state, floor, length, weight, time))
    return earliest.reshape(n, registers)


def band_hashes(column: pa.Array) -> pa.Array:
    """One hash for each band of every text's signature; texts without words have none."""
    rows = []
    for part in text_slices(column, SLICE_BYTES):
        owner, items, weights = shingles(part)
        found = signatures(owner, items, weights, len(part), BANDS * BAND_REGISTERS)
        points = mix(found.view(np.uint64)).reshape(len(part), BANDS, BAND_REGISTERS)
        total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS))
        for k in range(BAND_REGISTERS):
            total = mix(total * _STEP + points[:, :, k])
        filled = np.bincount(owner, minlength=len(part)) > 0
        rows += [bands if full else None for bands, full in zip(total.view(np.int64), filled)]
    return pa.array(rows, pa.list_(pa.int64()))


def shingle_sets(column: pa.Array) -> pa.Array:
    """Every text's multiset as sorted 32-bit hashes of (shingle, how often it came before)."""
    sets = []
    for part in text_slices(column, SLICE_BYTES):
        owner, items, weights = shingles(part)
        first = np.repeat(np.cumsum(weights) - weights, weights)
        nth = np.arange(len(first), dtype=np.uint64) - first.astype(np.uint64)
        units = (mix(np.repeat(items, weights) + nth * _STEP) >> np.uint64(32)).astype("<u4")
        ends = np.cumsum(np.bincount(owner, weights, len(part)).astype(int))
        sets += [np.unique(u).tobytes() for u in np.split(units, ends[:-1])]
    return pa.array(sets, pa.binary())


def set_members(sets: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(s.as_py(), "<i4") for s in sets], pa.list_(pa.int32()))


def sketches(sets: pa.Array) -> pa.Array:
    """For each set, whether each of its 64 * SKETCH_WORDS groups of members is odd in number.

    A member that only one of two sets has changes one bit, so the sketches of two sets differ
    in no more bits than the sets differ in members.
    """
    bits, rows = 64 * SKETCH_WORDS, []
    for s in sets:
        odd = np.bincount(np.frombuffer(s.as_py(), "<u4") % bits, minlength=bits) % 2
        rows.append(np.packbits(odd.astype(bool)).view(np.int64))
    return pa.array(rows, pa.list_(pa.int64()))


def overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    """Shared over joint size of two columns of sets."""
    found = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_py(), "<u4"), np.frombuffer(b.as_py(), "<u4")
        joint = len(np.unique(np.concatenate((a, b))))
        found.append((len(a) + len(b) - joint) / joint if joint else 0.0)
    return pa.array(found, pa.float64())


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose multisets overlap enough."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
    return both.where(F.arrow_udf(overlaps, "double")("left", "right") >= similarity).select("a", "b")


def _most_overlap(left: str, right: str) -> Column:
    """An upper bound of the overlap of two sets, from their ``size`` and ``sketch``."""
    differing = sum((F.bit_count(F.col(f"{left}.sketch")[i].bitwiseXOR(F.col(f"{right}.sketch")[i]))
                     for i in range(SKETCH_WORDS)), F.lit(0))
    total = F.col(f"{left}.size") + F.col(f"{right}.size")
    return (total - differing) / (total + differing)


def _possible(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) without those whose sketches rule out enough overlap."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.struct("size", "sketch").alias(f"of_{side}")), side)
    return pairs.where(_most_overlap("of_a", "of_b") >= similarity).select("a", "b")


def _proposals(rooted: DataFrame, classes: int) -> DataFrame:
    """Pairs (a, b) of every node with the most popular members of other classes in its buckets."""
    best = Window.partitionBy("bucket").orderBy(F.desc("popularity"), "node")
    hubs = (rooted.groupBy("bucket", "root").agg(
                F.max_by("node", "popularity").alias("node"), F.max("popularity").alias("popularity"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= classes)
            .groupBy("bucket").agg(F.collect_list(F.struct("node", "root")).alias("hubs")))
    met = rooted.join(hubs, "bucket").groupBy("node", "root").agg(
        F.array_distinct(F.flatten(F.collect_set("hubs"))).alias("hubs"))
    others = F.filter("hubs", lambda hub: hub.root != F.col("root"))
    return met.select("node", F.explode(others).alias("hub")).select(
        F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")).distinct()


def _with_room_for_overlap(rooted: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Members of buckets that hold several classes, with ``size``, ``sketch`` and ``shared``.

    ``shared`` counts a text's shingles that another of these texts has too. It bounds every
    overlap, so texts that share too few are left out. Hash collisions only raise the count.
    """
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    rooted = rooted.join(mixed.where("low <> high").select("bucket"), "bucket")
    sets = sets.join(rooted.select("node").distinct(), "node")
    own = (sets.select("node", F.explode(F.arrow_udf(set_members, "array<int>")("shingles")).alias("shingle"))
           .groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
           .where("n = 1").groupBy("node").agg(F.count("*").alias("own")))
    counts = (sets.select("node", "size", "sketch").join(own, "node", "left")
              .withColumn("shared", F.col("size") - F.coalesce("own", F.lit(0)))
              .where(F.col("shared") / F.col("size") >= similarity))
    return rooted.join(counts.select("node", "size", "sketch", "shared"), "node")


def _across_classes(counted: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) from different classes of a bucket that can overlap enough.

    Classes are paired before their members, the smaller one first, so pairs within a class
    never arise. Where both have one member in the bucket, these are compared at once.
    """
    def possible(left: str, right: str) -> Column:
        common = F.least(f"{left}.shared", f"{right}.shared")
        most = common / (F.col(f"{left}.size") + F.col(f"{right}.size") - common)
        return (most >= similarity) & (_most_overlap(left, right) >= similarity)

    member = F.struct("node", "size", "sketch", "shared")
    classes = counted.groupBy("bucket", "root").agg(
        F.struct(F.count("*").alias("n"), "root").alias("class"), F.any_value(member).alias("member"))
    small, large = (classes.select("bucket", F.col("class").alias(side), F.col("member").alias(f"{side}_one"))
                    for side in ("small", "large"))
    met = small.join(large, "bucket").where("small < large").where(
        (F.col("large.n") > 1) | possible("small_one", "large_one"))
    met = met.select("bucket", F.col("small.root").alias("small_root"), F.col("large.root").alias("large_root"))
    for side in ("small", "large"):
        met = met.join(counted.select("bucket", F.col("root").alias(f"{side}_root"), member.alias(side)),
                       ["bucket", f"{side}_root"])
    return met.where(possible("small", "large")).select(
        F.greatest("small.node", "large.node").alias("a"),
        F.least("small.node", "large.node").alias("b")).distinct()


def text_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Distinct texts with their class: text_key, first_id, class_id, class_key.

    ``first_id`` is the smallest ``doc_id`` with the text. ``class_id`` and ``class_key`` name
    the first document of the class. Null texts are not in the result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where(F.col("text").isNotNull()).select(
        F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("doc_id"), "text",
        text_key(F.col("text")).alias("text_key"))
    nodes = kept(docs.select("doc_id", "text_key",
                             F.arrow_udf(band_hashes, "array<bigint>")("text").alias("bands"))
                 .groupBy("text_key").agg(F.min("doc_id").alias("first_id"),
                                          F.any_value("bands").alias("bands"))
                 .withColumn("node", F.monotonically_increasing_id()))

    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    popular = F.shiftleft(F.sum("n"), 20) + F.pmod(F.xxhash64("node"), F.lit(1 << 20))
    members = kept(buckets.join(sizes, "bucket").groupBy("node")
                   .agg(popular.alias("popularity"), F.collect_list("bucket").alias("buckets"))
                   .select("node", "popularity", F.explode("buckets").alias("bucket")))
    shared = nodes.join(members.select("node").distinct(), "node").select(
        "node", "text_key", F.col("first_id").alias("doc_id"))
    sets = (docs.join(shared, ["text_key", "doc_id"]).dropDuplicates(["text_key", "doc_id"])
            .select("node", F.arrow_udf(shingle_sets, "binary")("text").alias("shingles"))
            .withColumns({"size": (F.octet_length("shingles") / 4).cast("long"),
                          "sketch": F.arrow_udf(sketches, "array<bigint>")("shingles")}).checkpoint())

    def with_roots(roots: DataFrame) -> DataFrame:
        return members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    compared = kept(_proposals(members.withColumn("root", F.col("node")), 1))
    links = kept(_similar(compared, sets, similarity))
    pairs = kept(_proposals(with_roots(connected_components(links)), CLASSES_MET).join(
        compared, ["a", "b"], "left_anti"))
    compared = compared.union(pairs)
    links = links.union(kept(_similar(_possible(pairs, sets, similarity), sets, similarity)))
    roots = connected_components(links)
    rooted = with_roots(roots)

    counted = kept(_with_room_for_overlap(rooted, sets, similarity))
    rest = kept(_across_classes(counted, similarity).join(compared, ["a", "b"], "left_anti"))
    found = kept(_similar(rest, sets, similarity))
    if not found.isEmpty():
        roots = connected_components(links.union(found))

    classed = nodes.join(roots, "node", "left").select(
        "text_key", "first_id", F.coalesce("root", "node").alias("root"))
    firsts = classed.groupBy("root").agg(F.min(F.struct("first_id", "text_key")).alias("first"))
    return classed.join(firsts, "root").select(
        "text_key", "first_id", F.col("first.first_id").alias("class_id"),
        F.col("first.text_key").alias("class_key"))


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every row: near duplicates share the smallest id of their class.

    Equal texts are always in one class, also when they have no words. A null text, or one
    unlike all others, is a class of its own. Texts of fewer than five words are one shingle.
    Near duplicates of near duplicates are in one class.
    """
    classes = text_classes(docs, similarity).select("text_key", "class_id")
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    class_id = F.nullif("class_id", F.lit(2 ** 63 - 1))
    return keyed.join(classes, "text_key", "left").select(
        "doc_id", F.coalesce(class_id, "doc_id").alias("class_id"))


def without_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The first document of each class, and every document whose text is null."""
    first = text_classes(docs, similarity).select(
        F.col("class_id").alias("id"), F.col("class_key").alias("key")).distinct()
    # The row stays packed, so that its columns may have any names.
    keyed = docs.where(F.col("text").isNotNull()).select(
        F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("id"),
        text_key(F.col("text")).alias("key"))
    firsts = keyed.join(first, ["id", "key"]).dropDuplicates(["id", "key"]).select("row.*")
    return firsts.union(docs.where(F.col("text").isNull()))
