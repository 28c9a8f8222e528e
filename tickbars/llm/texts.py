"""Words, shingles, training splits and row mapping shared by the text operators.

A word is a longest run of anything but a space and the characters \\x09 to
\\x0D. ``bytes.split`` and ``bytes.lower`` follow exactly this definition on
UTF-8 text: they cut at those six bytes and lower-case A to Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tickbars.sources.workdir import fresh_dir

SHINGLE_WORDS = 5
# Texts are cut together until they hold this many bytes.
SLICE_BYTES = 1 << 23


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; a null text has none."""
    return text.encode().split() if text else []


def number_lower_words(texts: pa.Array) -> tuple[list[str], list[np.ndarray]]:
    """The distinct words of texts, A to Z in lower case, and each text as their numbers."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = lists.flatten()
    # White space at either end of a text leaves an empty string there.
    full = pc.greater(pc.binary_length(found), 0)
    ends = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))[lists.offsets.to_numpy()]
    numbered = found.filter(full).dictionary_encode()
    return numbered.dictionary.to_pylist(), np.split(numbered.indices.to_numpy(), ends[1:-1])


def word_hashes(found: list[bytes] | list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def shingle_hashes(found: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, in order."""
    return join_hashes(word_hashes(found), size)


def join_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes of shingles, given those of a text's words.

    A text with fewer words has one shingle, the whole sequence; a text
    without words has none.
    """
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    mixed = np.full(count, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def in_remainder(key: Column, modulus: int, remainder: int) -> Column:
    """Whether ``crc32`` of the key written as text leaves this remainder."""
    digest = F.crc32(key.cast("string").cast("binary"))
    return F.coalesce(digest % modulus == remainder, F.lit(False))


def map_rows(
    df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], schema: str, rows: int = 256
) -> DataFrame:
    """Map every row of ``df`` to any number of rows of ``schema``.

    ``start`` runs once per task and returns the function applied to each
    row's values; rows travel as Arrow batches and are handled a few at a time.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                columns = [c.to_pylist() for c in batch.slice(at, rows).columns]
                yield from to_batches([r for values in zip(*columns) for r in apply(*values)], out)

    return df.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose ``text`` values hold about ``most_bytes`` each."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(bounds, bounds[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """As :func:`map_rows`, for functions that take the columns of many rows at once.

    ``df`` has a ``text`` column; each column comes as an Arrow array.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for part in text_slices(batch):
                yield from to_batches(list(apply(*part.columns)), out)

    return df.mapInArrow(run, schema)


def to_batches(found: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as one Arrow batch, or none if there are no rows."""
    if found:
        arrays = [pa.array(c, f.type) for c, f in zip(zip(*found), schema)]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    What follows then neither repeats the work above it nor depends on
    executors that may be lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def annotate(
    df: DataFrame, start: Callable[[], Callable[[list], list[tuple]]], name: str, schema: str, rows: int = 256
) -> DataFrame:
    """Add a struct column ``name``, found from the ``text`` column, to every row.

    ``start`` runs once per task and returns a function from texts to the
    struct's values. All other columns pass through as they are.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                found = zip(*apply(part.column("text").to_pylist()))
                struct = pa.StructArray.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(found, fields)], fields=list(fields)
                )
                names = [*part.schema.names, name]
                yield pa.RecordBatch.from_arrays([*part.columns, struct], names=names)

    return df.mapInArrow(run, StructType([*df.schema, StructField(name, StructType.fromDDL(schema))]))
