"""Marginal likelihood of texts under a unigram model of subwords.

An existing vocabulary gives the pieces; their probabilities are learned from
training words. A word can be cut into pieces in many ways, and its probability
is the sum over all of them, found by one forward pass over its bytes in log
space. A word that occurs in training is a further piece by itself, which
spans the whole lattice. A text's probability is the product over its words
and an end mark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.blocks import block_words, number_words, with_word_values
from tickbars.llm.encoder import text_encoder
from tickbars.llm.texts import map_rows, number_lower_words, stored, to_batches

# A piece that begins with this byte begins a word.
START = b" "
END = b""
# What every whole word's count leaves to the shorter pieces.
DISCOUNT = 0.5


def is_usable(piece: bytes) -> bool:
    """Whether a piece can occur in lower-cased words that are each led by a blank."""
    body = piece.removeprefix(START)
    return piece == START or body.split() == [body.lower()]


def piece_logs(counts: dict[bytes, float], pieces: list[bytes], ends: int) -> dict[bytes, float]:
    """Natural logarithms of piece and end probabilities, each count raised by one."""
    total = sum(counts.get(p, 0) for p in pieces) + len(pieces) + ends + 1
    return {p: math.log((counts.get(p, 0) + 1) / total) for p in pieces} | {END: math.log((ends + 1) / total)}


def word_log(word: bytes, logs: dict[bytes, float], longest: int) -> float:
    """The log probability of a word, summed over all its segmentations."""
    text = START + word
    forward = [0.0]
    for end in range(1, len(text) + 1):
        total = -math.inf
        for start in range(max(0, end - longest), end):
            log = logs.get(text[start:end])
            if log is not None:
                log += forward[start]
                high, low = (log, total) if log > total else (total, log)
                total = high + math.log1p(math.exp(low - high)) if low > -math.inf else high
        forward.append(total)
    return forward[-1]


def with_whole_word(subword_log: float, count: int, tokens: int, kinds: int) -> float:
    """Add the path that takes a word of this training count as one piece.

    ``tokens`` and ``kinds`` count all training tokens and the distinct ones.
    """
    if tokens == 0:
        return subword_log
    shorter = subword_log + math.log(DISCOUNT * kinds / tokens)
    return float(np.logaddexp(shorter, math.log((count - DISCOUNT) / tokens))) if count else shorter


def count_pieces(words: DataFrame, tokenizer: str) -> dict[bytes, int]:
    """How often each piece occurs in ``word, count``, cut as the tokenizer cuts them.

    Every task sums its own pieces, and at most one row per piece of the
    vocabulary reaches the driver.
    """
    schema = "piece int, count long"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        found: Counter[int] = Counter()
        for batch in batches:
            for word, count in zip(*(c.to_pylist() for c in batch.columns)):
                for part in encoder.pieces(" " + word.decode()):
                    for piece in memoryview(encoder.ids_of_chunk(part)).cast("I"):
                        found[piece] += count
        yield from to_batches(list(found.items()), out)

    parts = words.where("count > 0").select("word", "count").mapInArrow(run, schema)
    vocabulary = text_encoder(tokenizer).vocabulary()
    summed = parts.groupBy("piece").agg(F.sum("count").alias("total")).collect()
    return {vocabulary[r.piece]: r.total for r in summed}


def score_texts(docs: DataFrame, tokenizer: str, name: str = "lattice") -> DataFrame:
    """Score ``doc_id, text, marked``, learning from the documents that are marked.

    Returns ``doc_id, marked``; ``n_tokens``, the words and the end mark;
    ``n_known``, those that occur in marked documents; ``train_tokens``, all
    tokens of these; ``base_score``, the log10 probability under single word
    counts raised by one; and ``score``, the log10 probability of the text
    under the lattice model. A null or empty text is an end mark alone.
    """
    blocks = number_words(docs, lambda: number_lower_words, name)
    numbered = block_words(blocks)
    counted = numbered.groupBy("word").agg(F.sum("marked_count").alias("count"))
    counts = stored(counted, f"{name}-words")
    ends = blocks.where("codes is not null and marked").count()
    total = counts.agg(F.sum("count").alias("n"), F.count_if(F.col("count") > 0).alias("kinds")).first()
    tokens, kinds = (total.n or 0) + ends, total.kinds + (ends > 0)
    pieces = [p for p in text_encoder(tokenizer).vocabulary() if is_usable(p)]
    logs = piece_logs(count_pieces(counts, tokenizer), pieces, ends)
    longest = max(map(len, pieces))

    def start():
        return lambda word, count: [
            (word, count, with_whole_word(word_log(word, logs, longest), count, tokens, kinds))
        ]

    scored = map_rows(counts, start, "word binary, count long, log double")
    values = numbered.select("block", "number", "word").join(scored, "word").select("block", "number", "count", "log")

    def apply(rows: list[tuple], columns: list[pa.Array]) -> list[tuple]:
        seen, log = (c.to_numpy() for c in columns) if columns else (np.zeros(0, np.int64), np.zeros(0))
        base = np.log10((seen + 1) / (tokens + kinds + 1))
        end = math.log10((ends + 1) / (tokens + kinds + 1))
        end_log = with_whole_word(logs[END], ends, tokens, kinds)
        return [
            (
                doc_id,
                marked,
                len(numbers) + 1,
                int(np.count_nonzero(seen[numbers])) + (ends > 0),
                tokens,
                float(base[numbers].sum()) + end,
                (float(log[numbers].sum()) + end_log) / math.log(10),
            )
            for doc_id, marked, numbers in rows
        ]

    schema = (
        "doc_id long, marked boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return with_word_values(blocks, values, apply, schema)
