"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. Three letters in
a row are bound into one vector: each letter's vector is rotated by its place
and the three are multiplied. The sum of these vectors is the profile of a
text, and the sum over a language's texts its prototype. A text is given the
language whose prototype has the greatest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.texts import annotate, to_batches

DIMENSIONS = 1024
UNKNOWN = "und"
# Texts are profiled together until they hold this many characters.
BATCH_CHARS = 1 << 19
CODES_AT_ONCE = 1 << 13
_PLACE = 21  # bits of a code point


@lru_cache(1)
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The vector of each letter, which depends on its code point only."""
    rows = [np.random.default_rng(int(c)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1 for c in letters]
    return np.array(rows, np.int8).reshape(-1, DIMENSIONS)


def trigrams(text: str | None) -> np.ndarray:
    """Codes of three letters in a row, lower-cased; a gap between words is one blank.

    A text without letters has none.
    """
    if not text:
        return np.zeros(0, np.uint64)
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    points = np.where(letter_table()[points], points, 0).astype(np.uint64)
    points = points[(points != 0) | (np.roll(points, 1) != 0)]
    if not points.any():
        return np.zeros(0, np.uint64)
    points = np.concatenate([np.zeros(1, np.uint64), points])
    return points[:-2] << np.uint64(2 * _PLACE) | points[1:-1] << np.uint64(_PLACE) | points[2:]


def profiles(texts: list[np.ndarray]) -> np.ndarray:
    """The profile of each text, given its trigrams."""
    codes, where = np.unique(np.concatenate(texts), return_inverse=True)
    if len(codes) == 0:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    mask = np.uint64((1 << _PLACE) - 1)
    places = [codes >> np.uint64(2 * _PLACE), codes >> np.uint64(_PLACE) & mask, codes & mask]
    letters = np.unique(np.concatenate(places))
    vectors = letter_vectors(letters)
    rotated = [np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(codes), CODES_AT_ONCE):
        part = [np.searchsorted(letters, p[start : start + CODES_AT_ONCE]) for p in places]
        bound = rotated[0][part[0]] * rotated[1][part[1]] * rotated[2][part[2]]
        width = len(bound)
        inside = (where >= start) & (where < start + width)
        cells = owner[inside] * width + where[inside] - start
        counts = np.bincount(cells, minlength=len(texts) * width).reshape(len(texts), width)
        total += counts.astype(np.float32) @ bound.astype(np.float32)
    return total


def profile_texts(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The profiles of texts in order, computed for a bounded amount of text at a time."""
    found, held = [], 0
    for text in texts:
        found.append(trigrams(text))
        held += len(found[-1])
        if held >= BATCH_CHARS:
            yield from profiles(found)
            found, held = [], 0
    if found:
        yield from profiles(found)


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector per language of ``text, lang``; rows without a language are left out.

    Only one vector per language reaches the driver.
    """
    schema = "lang string, profile array<double>"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                langs, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                for lang, profile in zip(langs, profile_texts(texts)):
                    sums[lang] = sums.get(lang, 0) + profile.astype(np.float64)
        yield from to_batches(list(sums.items()), out)

    known = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    parts = known.mapInArrow(run, schema).select("lang", F.posexplode("profile").alias("at", "value"))
    summed = parts.groupBy("lang", "at").agg(F.sum("value").alias("value"))
    ordered = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("profile"))
    found = {r.lang: np.array([x.value for x in r.profile]) for r in ordered.collect()}
    return {lang: p / np.linalg.norm(p) for lang, p in sorted(found.items()) if p.any()}


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray], name: str = "found") -> DataFrame:
    """Add a struct ``lang_pred, score``: the nearest language and its cosine, 0 at least.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned. Of equal cosines the first name wins.
    """
    names = list(prototypes)
    known = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)

    def nearest(profile: np.ndarray) -> tuple[str, float]:
        length = float(np.linalg.norm(profile))
        if length == 0 or not names:
            return UNKNOWN, 0.0
        cosines = known @ profile / length
        best = int(cosines.argmax())
        return names[best], min(1.0, max(0.0, float(cosines[best])))

    def start():
        return lambda texts: [nearest(profile) for profile in profile_texts(texts)]

    return annotate(docs, start, name, "lang_pred string, score double")


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows whose text has a letter."""

    def start():
        return lambda texts: [(any(map(str.isalpha, text or "")),) for text in texts]

    return annotate(docs, start, "found_", "letters boolean").where("found_.letters").drop("found_")


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document."""
    return with_language(docs.select("doc_id", "text"), prototypes).select("doc_id", "found.*")
