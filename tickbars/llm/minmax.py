"""Near duplicates by min-max hashing of word shingles.

A permutation of all shingles gives two samples of a set, its least and its
greatest member, so half as many permutations make a signature as with minima
alone, and the estimate varies less. Signatures are cut into bands; documents
that agree in a band become candidates, and every link is confirmed on the full
sets. At a similarity of 85 per cent, two sets agree in none of the bands with a
chance of 3 in 10 million.

A large group of near copies would form a pair of each two members. Candidates
are therefore first compared with a leader, the document closest to what the
group has in common, and those that link are merged. Then documents of different
groups that agree in a band with few documents are compared. Where a crowded band
still holds several groups, an exact join on the rarest shingles of its documents
finds every link between them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.components import connected_components, merge
from tickbars.llm.pair_sets import linked_pairs, set_key, shingle_sets
from tickbars.llm.similarity import join_groups
from tickbars.llm.texts import map_texts, stored

PERCENT = 85
# Members of a set that are permuted at once.
AT_ONCE = 1 << 12
# Documents that agree in a band with at most this many are compared directly.
FEW = 16


class Bands:
    """Hashes of the bands of a set's min-max signature.

    A permutation multiplies 32-bit hashes by an odd number and gives two
    values, so half as many are needed as there are values.
    """

    def __init__(self, bands: int, values: int, seed: int):
        random = np.random.default_rng(seed)
        self.shape = bands, values
        self.factors = random.integers(0, 1 << 31, (bands * values // 2, 1), np.uint32) * 2 + 1
        self.mixers = random.integers(0, 1 << 62, self.shape, np.uint64) * 2 + 1

    def signature(self, found: np.ndarray) -> np.ndarray:
        """The least and the greatest member of a non-empty set of 64-bit hashes under each permutation."""
        short = found.view(np.uint32)[::2]
        parts = [self.factors * short[at : at + AT_ONCE] for at in range(0, len(short), AT_ONCE)]
        least, greatest = np.min([part.min(1) for part in parts], 0), np.max([part.max(1) for part in parts], 0)
        return np.stack([least, greatest], 1).reshape(self.shape)

    def keys(self, found: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each band; bands never share one."""
        mixed = ((self.signature(found) + np.uint64(1)) * self.mixers).sum(1, dtype=np.uint64)
        return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


WHOLE = Bands(bands=32, values=6, seed=11)


def profile(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands`` of every document; equal sets have equal keys."""

    def start():
        def describe(doc_id: int | None, found: np.ndarray) -> tuple:
            return doc_id, len(found), set_key(found), WHOLE.keys(found) if len(found) else None

        return lambda doc_ids, texts: map(describe, doc_ids.to_pylist(), shingle_sets(texts))

    schema = "doc_id long, n_shingles long, set_key string, bands array<long>"
    return map_texts(docs.select("doc_id", "text"), start, schema)


def sizes_allow(size: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes can link."""
    return 100 * F.least(size, other) >= percent * F.greatest(size, other)


def shared_bands(postings: DataFrame) -> DataFrame:
    """The postings of bands that ``n`` documents, several, have, with each band's leader.

    The leader agrees most often with others in all its bands together.
    """
    counts = postings.groupBy("band").agg(F.count("*").alias("n"))
    shared = postings.join(counts.where("n > 1"), "band")
    agreed = shared.groupBy("doc_id").agg(F.sum("n").alias("agreed"))
    rank = F.struct("agreed", -F.col("doc_id"))
    leaders = shared.join(agreed, "doc_id").groupBy("band").agg(F.max(rank).alias("leader"))
    return shared.join(leaders, "band")


def leader_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each document ``b`` and the first-ranked leader ``a`` of its bands."""
    return shared.groupBy(F.col("doc_id").alias("b")).agg((-F.max("leader")["col2"]).alias("a")).where("a <> b")


def mixed_bands(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings of bands with documents of several groups, with the ``group`` of each and the band's first, ``main``."""
    of_group = groups.select(F.col("node").alias("doc_id"), "component")
    grouped = postings.join(of_group, "doc_id", "left").select(
        "band", "doc_id", "size", F.coalesce("component", "doc_id").alias("group")
    )
    mixed = grouped.groupBy("band").agg(F.min("group").alias("main"), F.max("group").alias("last"))
    return grouped.join(mixed.where("main <> last").drop("last"), "band")


def candidates_between(postings: DataFrame, groups: DataFrame, percent: int, name: str) -> DataFrame:
    """Pairs ``a, b`` of different groups that agree in a band.

    In every band, documents outside its first group meet all others.
    """
    met = stored(mixed_bands(postings, groups), f"{name}-mixed")
    outside = met.where(F.col("group") != F.col("main")).select(
        "band", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "size", "group"))
    )
    once = (F.col("group") == F.col("main")) | (F.col("doc_id") < F.col("doc_id_b"))
    pairs = met.join(outside, "band").where(
        (F.col("group") != F.col("group_b")) & once & sizes_allow(F.col("size"), F.col("size_b"), percent)
    )
    return pairs.select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")).distinct()


def near_copies(docs: DataFrame, percent: int = PERCENT, name: str = "minmax") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document of ``doc_id, text``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Texts with fewer than five words are one shingle; a null or empty
    text has none and links with nothing. Rows that repeat an id count as one
    document, and a row without an id is in no component.
    """
    profiles = stored(profile(docs), f"{name}-profiles")
    classes = profiles.where("set_key is not null and doc_id is not null")
    classes = stored(classes.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), f"{name}-classes")
    # One document stands for all with an equal set.
    chosen = classes.select("set_key", F.col("first_id").alias("doc_id"))
    chosen = profiles.join(chosen, ["set_key", "doc_id"], "left_semi")
    postings = chosen.select("doc_id", F.col("n_shingles").cast("int").alias("size"), F.explode("bands").alias("band"))

    shared = stored(shared_bands(postings), f"{name}-bands")
    groups = connected_components(linked_pairs(docs, leader_pairs(shared), percent, f"{name}-led"), f"{name}-groups")
    few = candidates_between(shared.where(F.col("n") <= FEW), groups, percent, name)
    few = stored(few, f"{name}-pairs")
    if not few.isEmpty():
        groups = merge(groups, linked_pairs(docs, few, percent, f"{name}-links"), f"{name}-merged")
    crowded = mixed_bands(shared.where(F.col("n") > FEW), groups).select("doc_id").distinct()
    crowded = stored(crowded, f"{name}-crowded")
    if not crowded.isEmpty():
        groups = join_groups(docs.join(crowded, "doc_id", "left_semi"), percent, f"{name}-rest", groups)

    of_class = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    found = profiles.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"))
