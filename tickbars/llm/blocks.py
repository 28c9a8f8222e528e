"""Documents as numbered words of a block, to join per-word values by position.

Joining a value to every word of every document would shuffle each word of the
corpus. Here a task numbers the distinct words of a block of documents and
keeps each document as an array of these numbers. Only the distinct words of a
block travel to the table that holds a value per word, and only their values
come back to the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.texts import stored, text_slices, to_batches

# A block ends when its documents hold this many words.
BLOCK_WORDS = 1 << 22
BLOCKS = (
    "block long, doc_id long, marked boolean, codes binary, words array<binary>, marked_counts array<long>"
)


def number_words(
    docs: DataFrame,
    start: Callable[[], Callable[[pa.Array], tuple[list[str], list[np.ndarray]]]],
    name: str,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Write ``doc_id, text, marked`` as blocks of numbered words and read them back.

    ``start`` runs once per task and returns the function that cuts many texts:
    it gives their distinct words, and each text as numbers of these. Each document gives a row with its word numbers (unsigned
    32-bit) in ``codes``. Each block gives one more row with its distinct
    ``words`` in the order of their numbers, and how often each occurs in the
    documents that are ``marked``.
    """
    out = to_arrow_schema(StructType.fromDDL(BLOCKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        cut = start()
        block = TaskContext.get().partitionId() << 32
        numbers: dict[str, int] = {}
        held, counts = 0, np.zeros(0, np.int64)

        def close() -> Iterator[pa.RecordBatch]:
            found = [w.encode() for w in numbers]
            counted = np.pad(counts, (0, len(found) - len(counts)))
            yield from to_batches([(block, None, None, None, found, counted)], out)

        for batch in batches:
            for part in text_slices(batch):
                rows, seen = [], []
                found, texts = cut(part.column("text"))
                places = np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.uint32, len(found))
                for doc_id, marked, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "marked")), texts):
                    codes = places[text]
                    rows.append((block, doc_id, marked, codes.tobytes(), None, None))
                    held += len(codes)
                    if marked:
                        seen.append(codes)
                yield from to_batches(rows, out)
                added = np.bincount(np.concatenate([np.zeros(0, np.uint32), *seen]), minlength=len(numbers))
                counts = added + np.pad(counts, (0, len(added) - len(counts)))
                if held >= block_words:
                    yield from close()
                    numbers, held, counts, block = {}, 0, counts[:0], block + 1
        if numbers:
            yield from close()

    return stored(docs.select("doc_id", "text", "marked").mapInArrow(run, BLOCKS), name)


def block_words(blocks: DataFrame) -> DataFrame:
    """``block, number, word, marked_count``: the distinct words of each block."""
    listed = blocks.where(F.col("words").isNotNull()).select(
        "block", F.posexplode(F.arrays_zip("words", "marked_counts")).alias("number", "entry")
    )
    return listed.select(
        "block", "number", F.col("entry.words").alias("word"), F.col("entry.marked_counts").alias("marked_count")
    )


def with_word_values(
    blocks: DataFrame, values: DataFrame, apply: Callable[..., list[tuple]], schema: str
) -> DataFrame:
    """Give every document the values of its words, by position.

    ``values`` holds ``block, number`` and the value columns for every word of
    a block. ``apply(documents, columns)`` gets a block's documents as tuples
    ``(doc_id, marked, numbers)`` and each value column as an array in the
    order of the numbers, and returns rows of ``schema``.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))
    names = [c for c in values.columns if c not in ("block", "number")]

    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        columns = []
        if found.num_rows:
            ordered = found.take(np.argsort(found["number"].to_numpy()))
            columns = [ordered[c].combine_chunks() for c in names]
        rows = [
            (doc_id, marked, np.frombuffer(codes, np.uint32))
            for doc_id, marked, codes in zip(*(docs[c].to_pylist() for c in ("doc_id", "marked", "codes")))
        ]
        return pa.Table.from_batches(to_batches(apply(rows, columns), out), out)

    documents = blocks.where(F.col("codes").isNotNull()).select(
        F.col("block").alias("home"), "doc_id", "marked", "codes"
    )
    return documents.groupBy("home").cogroup(values.groupBy("block")).applyInArrow(run, schema)
