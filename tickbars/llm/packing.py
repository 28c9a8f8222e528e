"""Packing of documents into training sequences along a space-filling curve.

A document's token counts are projected to a few dimensions and placed on a
Hilbert curve, which keeps near points near. Documents sorted along the curve
therefore share sequences with documents that use the same tokens.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.encoder import ID_BYTES, text_encoder
from tickbars.llm.texts import map_texts, to_batches

SEQUENCE_TOKENS = 2048
# Token ids fall into this many features, these into few dimensions of 2 ** BITS cells.
FEATURES, DIMENSIONS, BITS = 1024, 4, 10
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, curve_key long"
)


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The positions of grid cells, one per row, on the Hilbert curve through their grid."""
    x = np.array(cells, np.int64).T
    levels = [1 << bit for bit in reversed(range(1, bits))]
    for level in levels:  # undo the turns of the curve, from the coarsest grid down
        for axis in x:
            upper = axis & level != 0
            swap = np.where(upper, 0, (x[0] ^ axis) & (level - 1))
            axis ^= swap
            x[0] ^= np.where(upper, level - 1, swap)
    for before, axis in zip(x, x[1:]):
        axis ^= before
    for flip in [np.where(x[-1] & level, level - 1, 0) for level in levels]:
        x ^= flip
    keys = np.zeros(x.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def curve_keys(texts: list[np.ndarray], projection: np.ndarray) -> np.ndarray:
    """The places of documents on the curve, from their token ids."""
    counts = np.sqrt([np.bincount(ids % FEATURES, minlength=FEATURES) for ids in texts])
    points = counts @ projection / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    # The normal distribution function spreads the projections evenly over the grid.
    shares = [[0.5 * math.erfc(-p / math.sqrt(2)) for p in point] for point in points.tolist()]
    return hilbert_keys(np.array(shares) * 0.999999 * (1 << BITS))


def encode_on_curve(docs: DataFrame, tokenizer: str, end_id: int, seed: int = 7) -> DataFrame:
    """``doc_id, curve_key, ids`` of every document, with its end token."""
    end = end_id.to_bytes(ID_BYTES, "little")

    def start():
        encode = text_encoder(tokenizer).encode_texts
        projection = np.random.default_rng(seed).standard_normal((FEATURES, DIMENSIONS))

        def place(doc_ids: pa.Array, texts: pa.Array) -> Iterator[tuple]:
            encoded = [ids + end for ids in encode(texts)]
            for at in range(0, len(encoded), 512):
                part = encoded[at : at + 512]
                keys = curve_keys([np.frombuffer(ids, "<u4") for ids in part], projection)
                yield from zip(doc_ids[at : at + 512].to_pylist(), keys.tolist(), part)

        return place

    return map_texts(docs.select("doc_id", "text"), start, "doc_id long, curve_key long, ids binary")


def powers_of_two(length: int) -> list[int]:
    """The powers of two that sum to a length, largest first."""
    return [1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1]


def pack_along_curve(encoded: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents, in curve order, into sequences of ``size`` tokens.

    Every task fills its sequences to the end. What is left of its last one
    becomes sequences whose lengths are powers of two, so nothing is padded.
    ``size`` must be a power of two itself.
    """
    out = to_arrow_schema(StructType.fromDDL(PIECES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []  # documents' parts that don't fill a sequence yet
        held = 0

        def fill(length: int) -> list[tuple]:
            """The pieces of one sequence, taken from the front of what waits."""
            nonlocal sequence, waiting, held
            rows, offset = [], 0
            for n, (doc_id, key, ids, at, end) in enumerate(waiting):
                take = min(end - at, length - offset)
                crc = zlib.crc32(ids[at * ID_BYTES : (at + take) * ID_BYTES])
                rows.append((doc_id, at, take, crc, len(ids) // ID_BYTES, sequence, offset, key))
                offset += take
                if offset == length:
                    rest = [(doc_id, key, ids, at + take, end)] if at + take < end else []
                    waiting = rest + waiting[n + 1 :]
                    break
            sequence, held = sequence + 1, held - length
            return rows

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows: list[tuple] = []
                columns = [c.to_pylist() for c in batch.slice(start, 256).columns]
                for doc_id, key, ids in zip(*columns):
                    waiting.append((doc_id, key, memoryview(ids), 0, len(ids) // ID_BYTES))
                    held += len(ids) // ID_BYTES
                    while held >= size:
                        rows += fill(size)
                yield from to_batches(rows, out)
        yield from to_batches([row for length in powers_of_two(held) for row in fill(length)], out)

    ordered = encoded.select("doc_id", "curve_key", "ids").repartitionByRange("curve_key", "doc_id")
    return ordered.sortWithinPartitions("curve_key", "doc_id").mapInArrow(run, PIECES)
