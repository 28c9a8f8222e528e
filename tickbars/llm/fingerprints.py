"""Fingerprints of weighted sets by consistent weighted sampling.

A text is the set of its five-word shingles, each weighted by how often it
occurs. For every sample, each shingle draws gamma-distributed values from its
hash, and the shingle with the least resulting value is the sample. Two texts
draw the same sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.texts import map_rows, shingle_hashes, stored, to_batches, words

SAMPLES = 64
EDITS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
# Rows at the edges of a task also carry what the neighbouring task needs.
EDGES = EDITS + ", part long, first_text string, last_text string"


class WeightedSampler:
    """Draws the samples. A gamma(2, 1) value is the sum of two exponential ones,

    each looked up by its own 12 bits of the shingle's hash.
    """

    def __init__(self, samples: int = SAMPLES, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        self.samples = samples
        self._exponential = random.standard_exponential((4, 4096, samples), np.float32)
        self._uniform = random.random((4096, samples), np.float32)

    def sample(self, terms: np.ndarray, weights: np.ndarray, at_once: int = 1 << 14) -> np.ndarray:
        """16 bits of each sample's term and weight step; no terms give no samples."""
        least = np.full(self.samples, np.inf, np.float32)
        chosen = np.zeros(self.samples, np.uint64)
        for start in range(0, len(terms), at_once):
            part = terms[start : start + at_once]
            keys = [(part >> np.uint64(12 * k)).astype(np.int64) & 4095 for k in range(5)]
            spread = self._exponential[0][keys[0]] + self._exponential[1][keys[1]]
            level = self._exponential[2][keys[2]] + self._exponential[3][keys[3]]
            shift = self._uniform[keys[4]]
            log_weight = np.log(weights[start : start + at_once]).astype(np.float32)[:, None]
            step = np.floor(log_weight / spread + shift)
            value = np.log(level) - spread * (step - shift + 1)
            first = value.argmin(axis=0)
            columns = np.arange(self.samples)
            steps = step[first, columns].astype(np.int64).astype(np.uint64)
            mixed = (part[first] ^ steps * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15)
            better = value[first, columns] < least
            least = np.where(better, value[first, columns], least)
            chosen = np.where(better, mixed >> np.uint64(48), chosen)
        return chosen.astype(">u2") if len(terms) else np.zeros(0, ">u2")

    def text(self, text: str | None) -> np.ndarray:
        """The samples of a text; one without words has none."""
        return self.sample(*np.unique(shingle_hashes(words(text)), return_counts=True))


@lru_cache(1)
def sampler() -> WeightedSampler:
    return WeightedSampler()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal samples; texts without words are like each other only."""
    if len(one) == 0 or len(other) == 0:
        return float(len(one) == len(other))
    return float(np.mean(one == other))


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint``: the samples as hexadecimal text."""

    def start():
        draw = sampler().text
        return lambda doc_id, text: [(doc_id, draw(text).tobytes().hex())]

    return map_rows(docs.select("doc_id", "text"), start, "doc_id long, fingerprint string")


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(doc_id: int | None, text: str, own: np.ndarray, following: str, after: np.ndarray) -> tuple:
    changed = edited(text, following)
    samples = sampler().text(changed)
    digest = hashlib.sha256(changed.encode()).hexdigest()
    prints = own.tobytes().hex(), samples.tobytes().hex()
    return doc_id, len(text), digest, *prints, likeness(own, samples), likeness(own, after)


def edit_sensitivity(docs: DataFrame, name: str = "fingerprints") -> DataFrame:
    """How like each document's fingerprint is to an edited copy's and to the next document's.

    The next document follows in ascending order of id; after the last comes
    the first. A null text counts as empty. Returns the columns of ``EDITS``.
    """
    out = to_arrow_schema(StructType.fromDDL(EDGES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, draw = TaskContext.get().partitionId(), sampler().text
        previous, first_text = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    text = text or ""
                    samples = draw(text)
                    if previous:
                        rows.append((*_compare(*previous, text, samples), part, None, None))
                    else:
                        first_text = text
                    previous = doc_id, text, samples
                yield from to_batches(rows, out)
        if previous:
            # The last document waits for the first one of the next part.
            doc_id, text, _ = previous
            yield from to_batches([(doc_id, *[None] * 6, part, first_text, text)], out)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    found = stored(ordered.mapInArrow(run, EDGES), name)
    edges = found.where(F.col("last_text").isNotNull())
    # One row per part, without texts, orders the parts; the last leads to the first.
    order = Window.orderBy("part")
    follows = edges.select(
        "part", F.coalesce(F.lead("part").over(order), F.first("part").over(order)).alias("next_part")
    )
    heads = edges.select(F.col("part").alias("next_part"), F.col("first_text").alias("following"))
    pairs = edges.select("doc_id", "part", "last_text").join(follows, "part").join(heads, "next_part")

    def start():
        draw = sampler().text
        return lambda doc_id, text, after: [_compare(doc_id, text, draw(text), after, draw(after))]

    last = map_rows(pairs.select("doc_id", "last_text", "following"), start, EDITS)
    columns = StructType.fromDDL(EDITS).names
    return found.where(F.col("last_text").isNull()).select(*columns).unionByName(last)
