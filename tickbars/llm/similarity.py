"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when the intersection of their shingle sets is at least
``percent`` per cent of the union. Such documents share a shingle among the
rarest of each, so only a short prefix of every set, rarest shingles first, is
joined. Filters on set sizes, on the shingles' positions and on how the rest of
the sets is spread discard most pairs before their sets are compared.

Large groups of copies would form a pair of each two members. The documents of
a shared shingle are therefore first compared with the one that has the fewest
rarer shingles, which is closest to what they have in common. Links found so
are merged, and then only pairs from different groups are left to compare.
This gives every group, but not every link; :func:`links_between_sets` lists
the links themselves. All filters run on ids, sizes, positions and a few counts,
so texts and sets move only for pairs that pass them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.components import connected_components, merge
from tickbars.llm.pair_sets import linked_pairs, set_key, shingle_sets
from tickbars.llm.texts import map_texts, stored, text_slices

PERCENT = 80
# Shingles are counted in parts of this many; those found once in a part are taken as rare.
COUNTED_AT_ONCE = 1 << 21
# Only the order of shingles depends on the list of common ones, never the result,
# so its length is a setting that bounds what every task holds.
COMMON_SHINGLES = 1 << 19
# Shingles in more documents than this are dealt over several tasks.
FREQUENT = 1 << 16
SALTS = 256
# Prefixes keep this many bits less of each hash. Shingles that then look alike
# only add pairs to compare.
DROPPED_BITS = 20
# Documents of a list that one task compares with those outside its first group.
LISTED_AT_ONCE = 1 << 12
# Two sets are first compared by how many shingles fall into each of so many bins.
BINS = 64


def common_shingles(docs: DataFrame, most: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent repeated shingles of all documents, sorted, and their counts."""
    schema = "shingle long, n long"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        again = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(found[again]), pa.array(counts[again])], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for part in text_slices(batch):
                sets += shingle_sets(part.column("text"))
                held = sum(map(len, sets))
                if held >= COUNTED_AT_ONCE:
                    yield repeated(sets)
                    sets, held = [], 0
        if sets:
            yield repeated(sets)

    counted = docs.select("text").mapInArrow(run, schema).groupBy("shingle").agg(F.sum("n").alias("n"))
    counted = stored(counted.withColumn("level", F.ceil(16 * F.log2("n"))), "shingle-counts")
    # So many levels from the top as fit; the driver gets one row per level, then the list.
    least, listed = 0, 0
    for level, n in sorted(counted.groupBy("level").count().collect(), reverse=True):
        listed += n
        if listed > most:
            least = level + 1
            break
    rows = counted.where(F.col("level") >= least).select("shingle", "n").toPandas().sort_values("shingle")
    return rows["shingle"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def rarest_first(
    shingles: np.ndarray, common: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A set in the order that all documents share, by count and then by hash; and the counts."""
    if len(common) == 0:
        return shingles, np.ones(len(shingles), np.int64)
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    count = np.where(common[at] == shingles, counts[at], 1)
    order = np.lexsort((shingles, count))
    return shingles[order], count[order]


def prefix_length(size: int, percent: int) -> int:
    """So many of the rarest shingles hold one of any set that links."""
    return size - -(-size * percent // 100) + 1


def enough_overlap(size: Column, other: Column, percent: int) -> Column:
    """The least intersection with which sets of these sizes link."""
    return F.ceil((size + other) * percent / (100 + percent))


def profile(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, prefix, n_frequent, spread``: equal sets have equal keys.

    The last ``n_frequent`` shingles of the prefix are in very many documents.
    ``spread`` counts the shingles in each bin.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def start():
        common, counts = shared.value

        def describe(doc_id: int | None, found: np.ndarray) -> tuple:
            if len(found) == 0:
                return doc_id, 0, None, None, 0, None
            length = prefix_length(len(found), percent)
            prefix, seen = (x[:length] for x in rarest_first(found, common, counts))
            spread = np.bincount(found & (BINS - 1), minlength=BINS)
            return doc_id, len(found), set_key(found), prefix >> DROPPED_BITS, int((seen > FREQUENT).sum()), spread

        return lambda doc_ids, texts: map(describe, doc_ids.to_pylist(), shingle_sets(texts))

    schema = (
        "doc_id long, n_shingles long, set_key string, prefix array<long>, n_frequent int, spread array<int>"
    )
    return map_texts(docs.select("doc_id", "text"), start, schema)


def shared_postings(chosen: DataFrame) -> DataFrame:
    """The prefix shingles that several of the profiles have, with each list's leader.

    The leader has the fewest rarer shingles. Lists of very frequent shingles are
    dealt over several tasks, each with a leader of its own.
    """
    postings = chosen.select(
        "doc_id",
        F.col("n_shingles").cast("int").alias("size"),
        (F.size("prefix") - F.col("n_frequent")).alias("rare"),
        F.posexplode("prefix").alias("position", "shingle"),
    )
    salt = F.when(F.col("position") >= F.col("rare"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)) + 1)
    salted = postings.select("doc_id", "size", "position", "shingle", F.coalesce(salt, F.lit(0)).alias("salt"))
    same = Window.partitionBy("shingle", "salt")
    led = salted.select(
        "*",
        F.count("*").over(same).alias("n"),
        F.first(F.struct("doc_id", "size", "position")).over(same.orderBy("position", "doc_id")).alias("leader"),
    )
    return led.where("n > 1 or salt > 0").drop("n", "salt")


def describe_sets(docs: DataFrame, percent: int, name: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The profiles of documents, the least id of each distinct set, its bins, and the shared postings."""
    profiles = stored(profile(docs, percent), f"{name}-profiles")
    classes = profiles.where("set_key is not null and doc_id is not null")
    classes = stored(classes.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), f"{name}-classes")
    # One document stands for all with an equal set.
    chosen = classes.select("set_key", F.col("first_id").alias("doc_id"))
    chosen = profiles.join(chosen, ["set_key", "doc_id"], "left_semi")
    shared = stored(shared_postings(chosen), f"{name}-postings")
    return profiles, classes, chosen.select("doc_id", "spread"), shared


def with_like_spread(pairs: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose shingles are spread over the bins so that they can link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (batch.column(c).flatten().to_numpy().reshape(-1, BINS).astype(np.int64) for c in ("x", "y"))
                most = np.minimum(x, y).sum(1)
                kept = (100 + percent) * most >= percent * (x.sum(1) + y.sum(1))
                yield batch.select(["a", "b"]).filter(pa.array(kept))

    first = spreads.select(F.col("doc_id").alias("a"), F.col("spread").alias("x"))
    second = spreads.select(F.col("doc_id").alias("b"), F.col("spread").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def leader_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of each document ``b`` with the leader ``a`` of most lists where the two can link."""
    size, position = F.col("leader.size"), F.col("leader.position")
    # All rarer shingles of the one that has fewer, and all others of either, may be shared.
    most = F.least("position", position) + F.least(F.col("size") - F.col("position"), size - position)
    led = shared.where(
        (F.col("leader.doc_id") != F.col("doc_id")) & (most >= enough_overlap(F.col("size"), size, percent))
    )
    return led.groupBy(F.col("doc_id").alias("b")).agg(F.mode("leader.doc_id", True).alias("a"))


def merge_linked(
    docs: DataFrame, spreads: DataFrame, shared: DataFrame, percent: int, name: str, known: DataFrame | None = None
) -> DataFrame:
    """``node, component`` of the documents that link, starting from the groups ``known``."""
    led = with_like_spread(leader_pairs(shared, percent), spreads, percent)
    links = linked_pairs(docs, led, percent, f"{name}-led")
    groups = connected_components(links, f"{name}-groups") if known is None else merge(known, links, f"{name}-groups")

    pairs = pairs_between_groups(shared, groups, percent, name)
    pairs = stored(with_like_spread(pairs, spreads, percent), f"{name}-pairs")
    if pairs.isEmpty():
        return groups
    return merge(groups, linked_pairs(docs, pairs, percent, f"{name}-links"), f"{name}-components")


def join_groups(docs: DataFrame, percent: int, name: str, known: DataFrame) -> DataFrame:
    """The groups ``node, component`` that all links between ``doc_id, text`` make of those known."""
    _, _, spreads, shared = describe_sets(docs, percent, name)
    return merge_linked(docs, spreads, shared, percent, name, known)


def linked_groups(docs: DataFrame, percent: int = PERCENT, name: str = "near") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document of ``doc_id, text``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Texts with fewer than five words are one shingle; without words a
    text has none and links with nothing. Rows that repeat an id count as one
    document, and a row without an id is in no component.
    """
    profiles, classes, spreads, shared = describe_sets(docs, percent, name)
    groups = merge_linked(docs, spreads, shared, percent, name)
    of_class = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    found = profiles.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"))


def pairs_between_groups(shared: DataFrame, groups: DataFrame, percent: int, name: str) -> DataFrame:
    """Pairs ``a, b`` of different groups that share a prefix shingle and pass the filters.

    In every list of documents with a shingle, those outside the list's first
    group meet all others; documents of one group never meet. Long lists are cut
    into parts, which those outside meet in different tasks.
    """
    grouped = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "shingle", "doc_id", "size", "position", F.coalesce("component", "doc_id").alias("group")
    )
    parts = (F.call_function("div", F.count("*"), F.lit(LISTED_AT_ONCE)) + 1).alias("parts")
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("main"), F.max("group").alias("last"), parts)
    mixed = mixed.where("main <> last").drop("last")
    listed = stored(grouped.join(mixed, "shingle"), f"{name}-mixed")
    outside = listed.where(F.col("group") != F.col("main")).select(
        "shingle",
        *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "size", "position", "group")),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
    )
    listed = listed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    smaller, larger = F.least("size", "size_b"), F.greatest("size", "size_b")
    left = F.least(F.col("size") - F.col("position"), F.col("size_b") - F.col("position_b"))
    once = (F.col("group") == F.col("main")) | (F.col("doc_id") < F.col("doc_id_b"))
    met = listed.join(outside, ["shingle", "part"]).where(
        (F.col("group") != F.col("group_b"))
        & once
        & (100 * smaller >= percent * larger)
        & (left >= enough_overlap(F.col("size"), F.col("size_b"), percent))
    )
    return met.select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")).distinct()


def links_between_sets(docs: DataFrame, percent: int = PERCENT, name: str = "links") -> tuple[DataFrame, DataFrame]:
    """Every link of ``doc_id, text``, as ``a, b`` with ``a < b``, and ``doc_id, first_id``.

    Of documents with equal sets, the one with the least id, ``first_id``, stands
    for all; two documents link if they share it or if theirs link. Rows without
    words or without an id have no links and are left out. A group of near copies
    has as many links as pairs, so this can be far more than the groups.
    """
    profiles, classes, spreads, shared = describe_sets(docs, percent, name)
    apart = docs.sparkSession.createDataFrame([], "node long, component long")
    pairs = with_like_spread(pairs_between_groups(shared, apart, percent, name), spreads, percent)
    links = linked_pairs(docs, pairs, percent, name)
    members = profiles.where(F.col("doc_id").isNotNull()).join(classes, "set_key").select("doc_id", "first_id")
    return stored(links, f"{name}-found"), members.distinct()
