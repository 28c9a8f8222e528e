"""Byte-pair encoding and decoding through a table of distinct words.

The texts of a task are cut into words, each with the space before it, and kept
as numbers of the distinct words of a block. These words are dealt into buckets
by their hash. A bucket gathers its words from all blocks, encodes each distinct
one once, and sends the ids back to the blocks, where they take the place of the
words' numbers. Texts don't travel: each block is a file in shared storage, under
a new name for every attempt of a task, and its words carry that name. Words and
ids travel packed, in a row per block and bucket.

Decoding looks ids up in the vocabulary, whose size is fixed and which every task holds.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.encoder import ID_BYTES, text_encoder
from tickbars.llm.texts import map_rows, text_slices, to_batches
from tickbars.sources.workdir import fresh_dir

# A block ends when its texts hold this many words.
BLOCK_WORDS = 1 << 21
# The content of a block's file: a row with numbers in the form of :func:`packed`.
TEXTS = pa.schema({"doc_ids": pa.list_(pa.int64()), "lengths": pa.binary(), "numbers": pa.binary(), "places": pa.binary()})


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed: their first bytes together, then their second, and so on."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(content: bytes) -> np.ndarray:
    """The numbers that :func:`packed` was given."""
    size = int.from_bytes(content[:8], "little")
    planes = pa.decompress(content[8:], size * ID_BYTES, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(ID_BYTES, -1).T).view("<u4").ravel()


def escaped(word: str) -> str:
    """A word without zero characters, which separate words; :func:`unescaped` undoes it."""
    return word.replace("\x01", "\x01\x02").replace("\0", "\x01\x01") if "\x01" in word or "\0" in word else word


def unescaped(word: str) -> str:
    return word.replace("\x01\x01", "\0").replace("\x01\x02", "\x01") if "\x01" in word else word


def write_blocks(docs: DataFrame, tokenizer: str, buckets: int, folder: str) -> DataFrame:
    """``file, bucket, words``: the distinct words of ``doc_id, text`` per block and bucket.

    The block's ``file`` has the ids of its documents, their ``lengths`` in words,
    the ``numbers`` of all words and the bucket (``places``) of each distinct one.
    """
    schema = "file string, bucket int, words binary"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = text_encoder(tokenizer).number_chunks
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        known: dict[str, int] = {}
        doc_ids, lengths, numbers = [], [], []

        def close() -> Iterator[pa.RecordBatch]:
            words = np.array(list(map(escaped, known)), object)
            places = np.fromiter((xxhash.xxh32_intdigest(w) % buckets for w in words), np.uint32, len(words))
            name = f"{path}/{uuid.uuid4().hex}.words"
            texts = {"doc_ids": doc_ids, "lengths": packed(np.concatenate(lengths)),
                     "numbers": packed(np.concatenate(numbers)), "places": packed(places)}
            table = pa.Table.from_pylist([texts], TEXTS)
            with files.open_output_stream(name) as file, pa.ipc.new_stream(file, TEXTS) as writer:
                writer.write_table(table)
            order = np.argsort(places, kind="stable")
            filled, starts = np.unique(places[order], return_index=True)
            parts = np.split(words[order], starts[1:])
            rows = [(name, bucket, ("\0".join(part) + "\0").encode()) for bucket, part in zip(filled.tolist(), parts)]
            yield from to_batches(rows, out)

        for batch in batches:
            for part in text_slices(batch):
                found, texts = cut(part.column("text"))
                own = np.fromiter((known.setdefault(w, len(known)) for w in found), np.uint32, len(found))
                doc_ids += part.column("doc_id").to_pylist()
                lengths.append(np.fromiter(map(len, texts), np.uint32, len(texts)))
                numbers.append(own[np.concatenate(texts)])
                if sum(map(len, numbers)) >= BLOCK_WORDS:
                    yield from close()
                    known, doc_ids, lengths, numbers = {}, [], [], []
        if doc_ids:
            yield from close()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encode_buckets(words: DataFrame, tokenizer: str) -> DataFrame:
    """``file, bucket, counts, ids``: how many ids each word of a block and bucket has, and all these ids.

    Each distinct word of a bucket is encoded once, whatever number of blocks has it.
    """
    schema = "file string, bucket int, counts binary, ids binary"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(found: pa.Table) -> pa.Table:
        # The words of other buckets never come again, so the encoder need not keep any.
        encode, known = text_encoder(tokenizer, recent=1).ids_of_chunk, {}
        rows = []
        for file, bucket, joined in zip(*(found[c].to_pylist() for c in ("file", "bucket", "words"))):
            ids = []
            for word in joined.decode().split("\0")[:-1]:
                if word not in known:
                    known[word] = encode(unescaped(word))
                ids.append(known[word])
            counts = np.fromiter(map(len, ids), np.uint32, len(ids)) // ID_BYTES
            rows.append((file, bucket, packed(counts), packed(np.frombuffer(b"".join(ids), "<u4"))))
        return pa.Table.from_batches(to_batches(rows, out), out)

    return words.groupBy("bucket").applyInArrow(run, schema)


def encode_by_word(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` of ``doc_id, text``: token ids as little-endian unsigned 32-bit integers.

    A null text has no ids. Every row is encoded, also if it repeats an id.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "bpe-blocks")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, ids binary"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(found: pa.Table) -> pa.Table:
        name = found["file"][0].as_py()
        files, _ = FileSystem.from_uri(folder)
        with files.open_input_stream(name) as file, pa.ipc.open_stream(file) as reader:
            texts = reader.read_all().to_pylist()[0]
        lengths, numbers, places = (unpacked(texts[c]) for c in ("lengths", "numbers", "places"))
        found = found.sort_by("bucket")
        counts = np.concatenate(list(map(unpacked, found["counts"].to_pylist()))).astype(np.int64)
        ids = np.concatenate(list(map(unpacked, found["ids"].to_pylist())))
        # The ids are in the order of buckets; the words of a bucket in that of their numbers.
        order = np.argsort(places, kind="stable")
        starts, sizes = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        starts[order], sizes[order] = np.cumsum(counts) - counts, counts
        rows, ends = [], np.cumsum(lengths, dtype=np.int64)
        for doc_id, start, end in zip(texts["doc_ids"], (ends - lengths).tolist(), ends.tolist()):
            words = numbers[start:end]
            many = sizes[words]
            # Each word's ids follow each other from its start.
            at = np.repeat(starts[words] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            rows.append((doc_id, ids[at].tobytes()))
        return pa.Table.from_batches(to_batches(rows, out), out)

    words = write_blocks(docs, tokenizer, buckets, folder)
    return encode_buckets(words, tokenizer).groupBy("file").applyInArrow(run, schema)


def decode_ids(ids: bytes, vocabulary: list[bytes]) -> str:
    """The text of token ids; bytes that are no UTF-8 become replacement characters."""
    pieces = map(vocabulary.__getitem__, memoryview(ids).cast("I"))
    return b"".join(pieces).decode("utf-8", "replace")


def round_trip_digests(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of encoded documents."""

    def start():
        vocabulary = text_encoder(tokenizer).vocabulary()

        def digest(doc_id: int | None, ids: bytes) -> list[tuple]:
            text = decode_ids(ids, vocabulary)
            found = [hashlib.sha256(x).hexdigest() for x in (ids, text.encode())]
            return [(doc_id, len(ids) // ID_BYTES, *found)]

        return digest

    return map_rows(
        encoded.select("doc_id", "ids"),
        start,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
