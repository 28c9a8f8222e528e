"""Token ids of whole texts for byte-level BPE vocabulary files.

Such a tokenizer first cuts a text into short pieces by a fixed pattern and
then merges the bytes of each piece on its own. Most words of a corpus are
repeated, so many texts are cut at once, each distinct chunk is encoded once and
recent ones are kept; the ``tokenizers`` model only sees new ones. The ids equal those of the library's
``encode(text, add_special_tokens=False)``. They are kept as little-endian
unsigned 32-bit integers in ``bytes``, which join and hash quickly.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# The pattern by which byte-level BPE tokenizers cut text into pieces.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same for texts of ASCII characters, which is found in a fraction of the time.
ASCII_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
ID_BYTES = 4
# A mark after a word is a piece of its own.
MARKS = frozenset(".,;:!?")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a vocabulary file, read on the driver and shipped to tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def find_pieces(text: str) -> list[str]:
    """Cut a text without added tokens into the tokenizer's pieces."""
    return (ASCII_PIECES if text.isascii() else PIECES).findall(text)


class TextEncoder:
    """Encodes texts with one vocabulary, keeping the ids of ``recent`` to twice as many pieces."""

    def __init__(self, content: str, recent: int = 1 << 19) -> None:
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        spec = json.loads(content)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level vocabularies without a normalizer are supported")
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self._added = [t["content"] for t in spec["added_tokens"]]
        self._recent = recent
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha():
            letters = piece.replace(" ", self._letters[32])
        else:
            letters = piece.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()

    def pieces(self, text: str) -> list[str]:
        """The pieces that the tokenizer encodes one by one; added tokens stand alone."""
        if not any(token in text for token in self._added):
            return PIECES.findall(text)
        found = []
        for part in regex.split("(" + "|".join(map(regex.escape, self._added)) + ")", text):
            found += [part] if part in self._added else PIECES.findall(part)
        return found

    def _ids_of_piece(self, piece: str) -> bytes:
        ids = self._ids.get(piece)
        if ids is None:
            ids = self._older.get(piece)
            if ids is None:
                ids = self._encode_piece(piece)
            if len(self._ids) >= self._recent:
                self._ids, self._older = {}, self._ids
            self._ids[piece] = ids
        return ids

    def ids_of_chunk(self, chunk: str) -> bytes:
        """The ids of a chunk of :meth:`number_chunks` or a piece of :meth:`pieces`.

        Only pieces are kept: most chunks of several are rare, and looking for them costs more than joining.
        """
        if chunk[:1] == " ":
            if chunk[1:].isalpha():
                return self._ids_of_piece(chunk)
            if chunk[-1] in MARKS and chunk[1:-1].isalpha():
                return self._ids_of_piece(chunk[:-1]) + self._ids_of_piece(chunk[-1])
        if chunk in self._added:
            return array("I", [self._tokenizer.token_to_id(chunk)]).tobytes()
        return b"".join(map(self._ids_of_piece, find_pieces(chunk)))

    def number_chunks(self, texts: pa.Array) -> tuple[list[str], list[np.ndarray]]:
        """Chunks that are encoded on their own, and each text as their numbers.

        A chunk is a space and what follows it up to the next one. Texts that
        hold added tokens, or white space on both sides of a space, can't be cut
        there; their chunks are the tokenizer's pieces. A null text is empty.
        """
        texts = pc.fill_null(texts, "")
        lists = pc.split_pattern(texts, " ")
        cut = lists.flatten().dictionary_encode()
        bounds, numbers = lists.offsets.to_numpy(), cut.indices.to_numpy().copy()
        first = pc.list_element(lists, 0).dictionary_encode()

        def of_chunks(flags: pa.Array) -> np.ndarray:
            return flags.to_numpy(zero_copy_only=False)[numbers]

        blank = of_chunks(pc.equal(cut.dictionary, ""))
        opens = blank | of_chunks(pc.utf8_is_space(pc.utf8_slice_codeunits(cut.dictionary, 0, 1)))
        ends = of_chunks(pc.utf8_is_space(pc.utf8_slice_codeunits(cut.dictionary, -1)))
        blank[bounds[:-1]] = False  # no space comes before a text's first chunk
        uneven = (ends | blank)[:-1] & opens[1:]
        uneven[bounds[1:-1] - 1] = False
        whole = set((np.searchsorted(bounds, np.flatnonzero(uneven), "right") - 1).tolist())
        for token in self._added:
            whole.update(np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)).tolist())

        numbers[bounds[:-1]] = len(cut.dictionary) + first.indices.to_numpy()
        found = np.split(numbers, bounds[1:-1])
        spaced = pc.binary_join_element_wise(" ", cut.dictionary, "")
        # By way of an array of objects, strings come several times faster than from ``to_pylist``.
        chunks = [c for part in (spaced, first.dictionary) for c in part.to_numpy(zero_copy_only=False).tolist()]
        more: dict[str, int] = {}
        for at in whole:
            pieces = self.pieces(texts[at].as_py())
            places = (len(chunks) + more.setdefault(p, len(more)) for p in pieces)
            found[at] = np.fromiter(places, np.int32, len(pieces))
        return chunks + list(more), found

    def encode_texts(self, texts: pa.Array) -> list[bytes]:
        """The ids of whole texts; a null text has none."""
        if len(texts) == 0:
            return []
        chunks, numbers = self.number_chunks(texts)
        ids = pa.array(map(self.ids_of_chunk, chunks), pa.large_binary(), size=len(chunks))
        taken = ids.take(pa.array(np.concatenate(numbers)))
        _, offsets, content = taken.buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, numbers)])].tolist()
        return [content[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])]

    def encode(self, text: str | None) -> bytes:
        """The ids of one text."""
        return self.encode_texts(pa.array([text], pa.string()))[0]

    def vocabulary(self) -> list[bytes]:
        """The bytes that each id stands for."""
        bytes_of = {letter: b for b, letter in self._letters.items()}
        by_id = {i: piece for piece, i in self._tokenizer.get_vocab(with_added_tokens=True).items()}
        return [
            by_id[i].encode() if by_id[i] in self._added else bytes(bytes_of[c] for c in by_id[i])
            for i in range(len(by_id))
        ]


@lru_cache(2)
def text_encoder(content: str, recent: int = 1 << 19) -> TextEncoder:
    """One encoder per Python worker, so that tasks share its recent chunks."""
    return TextEncoder(content, recent)
