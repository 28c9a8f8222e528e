"""A corpus as token files: one compressed wavelet matrix per shard.

Documents are encoded in ascending order of id and every document ends with
an end token. Tasks write their shards straight to shared storage under new
names and report them in a manifest; only reported files are read, so a task
that ran twice leaves no double documents.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.encoder import ID_BYTES, text_encoder
from tickbars.llm.texts import map_rows, text_slices, to_batches
from tickbars.llm.wavelet import WaveletMatrix, pack_shard, unpack_shard

MANIFEST = "file string, first_doc long, task_shard int, n_docs long, n_tokens long"


def write_shards(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_tokens: int = 1 << 22
) -> None:
    """Write ``doc_id, text`` as token files of about ``shard_tokens`` ids.

    A null text is an empty document. A longer document has a file of its own.
    Rows that repeat an id are documents of their own, in any order.
    """
    out = to_arrow_schema(StructType.fromDDL(MANIFEST))
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        levels = max(len(encoder.vocabulary()) - 1, end_id).bit_length()
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        ids: list[int | None] = []
        encoded: list[bytes] = []
        written = held = 0

        def shard() -> list[tuple]:
            tokens = np.frombuffer(b"".join(encoded), "<u4")
            lengths = [len(e) // ID_BYTES for e in encoded]
            name = f"{uuid.uuid4().hex}.tokens"
            with files.open_output_stream(f"{path}/{name}") as file:
                narrow = tokens.astype(np.uint16) if levels <= 16 else tokens
                file.write(pack_shard(WaveletMatrix.build(narrow, levels), ids, lengths))
            return [(name, ids[0], written, len(ids), len(tokens))]

        for batch in batches:
            for part in text_slices(batch):
                texts = encoder.encode_texts(part.column("text"))
                for doc_id, text_ids in zip(part.column("doc_id").to_pylist(), texts):
                    ids.append(doc_id)
                    encoded.append(text_ids + end)
                    held += len(encoded[-1]) // ID_BYTES
                    if held >= shard_tokens:
                        yield from to_batches(shard(), out)
                        written, held, ids, encoded = written + 1, 0, [], []
        if ids:
            yield from to_batches(shard(), out)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")


def _over_shards(
    spark: SparkSession, folder: str, answer: Callable[..., Iterable[tuple]], schema: str, wanted: Column | None = None
) -> DataFrame:
    """What ``answer`` finds in each file, one task per file.

    It gets a file's matrix, document ids, their lengths and the number of
    tokens in all files before. Files can be chosen by ``start`` and ``n_tokens``.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "task_shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One small row per file; the files themselves are read in tasks of their own.
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")
    if wanted is not None:
        placed = placed.where(wanted)

    def start():
        files, path = FileSystem.from_uri(folder)

        def read(name: str, first: int) -> Iterable[tuple]:
            with files.open_input_stream(f"{path}/{name}") as file:
                return answer(*unpack_shard(file.read()), first)

        return read

    tasks = max(1, manifest.count())
    return map_rows(placed.select("file", "start").repartition(tasks), start, schema, rows=1)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files.

    ``start`` counts the tokens of all documents before it.
    """

    def listed(matrix: WaveletMatrix, doc_ids: list, lengths: list[int], first: int) -> Iterator[tuple]:
        tokens, at = matrix.tokens().astype("<u4"), 0
        for doc_id, length in zip(doc_ids, lengths):
            yield doc_id, first + at, length, zlib.crc32(tokens[at : at + length])
            at += length

    return _over_shards(spark, folder, listed, "doc_id long, start long, n_tokens long, ids_crc32 long")


def count_tokens(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """``token, occurrences`` in the whole corpus for each of a few tokens, without rebuilding any text."""

    def counted(matrix: WaveletMatrix, doc_ids: list, lengths: list[int], first: int) -> Iterator[tuple]:
        return ((token, matrix.count(token)) for token in set(tokens))

    found = _over_shards(spark, folder, counted, "token long, n long")
    return found.groupBy("token").agg(F.sum("n").alias("occurrences"))


def find_tokens(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """Every occurrence of a few tokens: ``token, doc_id, at``, with ``at`` counted from the document's start."""

    def located(matrix: WaveletMatrix, doc_ids: list, lengths: list[int], first: int) -> Iterator[tuple]:
        ends = np.cumsum(lengths)
        for token in set(tokens):
            places = matrix.places(token)
            owners = np.searchsorted(ends, places, side="right")
            for place, owner in zip(places.tolist(), owners.tolist()):
                yield token, doc_ids[owner], place - int(ends[owner]) + lengths[owner]

    return _over_shards(spark, folder, located, "token long, doc_id long, at long")


def tokens_at(spark: SparkSession, folder: str, positions: Sequence[int]) -> DataFrame:
    """``position, token`` at a few positions in the corpus, opening only the files that hold them.

    Positions count from the first document on, as ``start`` of :func:`read_shards` does.
    Those outside the corpus give no row.
    """

    def read(matrix: WaveletMatrix, doc_ids: list, lengths: list[int], first: int) -> Iterator[tuple]:
        return ((at, matrix.access(at - first)) for at in set(positions) if first <= at < first + matrix.size)

    held = F.exists(
        F.array(*map(F.lit, positions)).cast("array<long>"),
        lambda at: (at >= F.col("start")) & (at < F.col("start") + F.col("n_tokens")),
    )
    return _over_shards(spark, folder, read, "position long, token long", held)
