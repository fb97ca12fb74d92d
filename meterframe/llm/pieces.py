"""Encoding texts with byte-level BPE vocabularies, one space-led piece at a time.

Byte-level pre-tokenizers let a space only lead the token that follows it, so a text
can be cut before every space that has a non-space behind it without changing its
tokens. Pieces repeat far more often than texts do: the different ones of many texts are
looked up or encoded once, and Arrow puts their ids in the texts' order.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from xxhash import xxh3_64_hexdigest

# Memory of each of a worker's two caches, and the most that a word takes in one.
CACHE_BYTES = 128 << 20
PIECE_BYTES = 300
LONGEST_KEPT = 24
# Text encoded at a time.
TEXT_BYTES = 16 << 20

# How byte-level vocabularies split text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

CLOSING = {",", "."}
# A space before any white space, the control characters that some count as such included.
WIDE_GAP = r" [\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_WIDE_GAP = re.compile(r" \s")
_PIECE_START = re.compile(r" (?=\S)")


def bounded_slices(batch: pa.RecordBatch, text_column: int) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``TEXT_BYTES`` of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    share = (np.cumsum(sizes, dtype=np.int64) - sizes) // TEXT_BYTES
    starts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


class PieceCache(dict):
    """Ids of pieces as little-endian 32-bit bytes. Only short words stay, and none once it is full."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.room = CACHE_BYTES

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if self.room > 0 and len(piece) <= LONGEST_KEPT and (piece.isalpha() or len(piece) <= 2):
            self.room -= PIECE_BYTES
            self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes whole texts with a function that gives the ids of one pre-token."""

    def __init__(self, encode_word: Callable[[str], Iterable[int]]):
        self.encode_word = encode_word
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.first = PieceCache(self._encode_piece)
        self.spaced = PieceCache(self._encode_spaced)

    def _encode_spaced(self, piece: str) -> bytes:
        # Words, with or without a closing mark, are told without splitting.
        if piece.isalpha():
            return pack_ids(self.encode_word(" " + piece))
        if piece[-1:] in CLOSING and piece[:-1].isalpha():
            return self.spaced[piece[:-1]] + self.first[piece[-1]]
        return self._encode_piece(" " + piece)

    def _encode_piece(self, piece: str) -> bytes:
        words = self.split(piece)
        if len(words) == 1:
            return pack_ids(self.encode_word(piece))
        return b"".join(
            self.spaced[word[1:]] if word[0] == " " else self.first[word] for word in words
        )

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        pieces = _PIECE_START.split(text) if _WIDE_GAP.search(text) else text.split(" ")
        ids = list(map(self.spaced.__getitem__, pieces[1:]))
        return self.first[pieces[0]] + b"".join(ids)


    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text of a column, as ``encode`` gives them."""
        for rows in bounded_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), 0):
            yield from self._encode_some(rows.column(0))

    def _encode_some(self, texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "")
        # Where white space follows a space, that space leads no piece.
        gaps = pc.match_substring_regex(texts, WIDE_GAP).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(gaps), "", texts)
        split = pc.split_pattern(plain, " ")
        pieces = split.values.dictionary_encode()
        known = list(map(self.spaced.__getitem__, pieces.dictionary.to_pylist()))
        # The first piece of a text has no space before it, so each gets an entry of its own.
        starts = split.offsets.to_numpy()
        whole = pc.if_else(pa.array(gaps), texts, None).to_pylist()
        first = [
            self.encode(text) if text else self.first[piece] if piece else b""
            for text, piece in zip(whole, pc.list_element(split, 0).to_pylist())
        ]
        places = pieces.indices.to_numpy(zero_copy_only=False).copy()
        places[starts[:-1]] = np.arange(len(known), len(known) + len(first))
        joined = pa.array(known + first, pa.large_binary()).take(pa.array(places))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[starts].tolist()
        ids = memoryview(joined.buffers()[2] or b"")
        return [bytes(ids[a:b]) for a, b in zip(ends, ends[1:])]


def pack_ids(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


_WORKER_ENCODERS: dict[str, PieceEncoder] = {}


def worker_encoder(name: str, build: Callable[[], PieceEncoder]) -> PieceEncoder:
    """The encoder ``name`` of this worker process, so its pieces outlive a task."""
    if name not in _WORKER_ENCODERS:
        _WORKER_ENCODERS.clear()
        _WORKER_ENCODERS[name] = build()
    return _WORKER_ENCODERS[name]


def library_encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker's encoder for a byte-level ``tokenizers`` file, given as its JSON text.

    Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``; the strings
    of special tokens are ordinary text.
    """
    name = f"library {xxh3_64_hexdigest(tokenizer_json)}"
    return worker_encoder(name, lambda: _library_encoder(tokenizer_json))


def _library_encoder(tokenizer_json: str) -> PieceEncoder:
    model = Tokenizer.from_str(tokenizer_json).model
    letters = byte_letters()

    tokenize, space = model.tokenize, letters[32]

    def encode_word(word: str) -> list[int]:
        if word.isascii() and word[1:].isalpha() and word[0] == " ":
            return [token.id for token in tokenize(space + word[1:])]
        visible = word.encode().decode("latin-1").translate(letters)
        return [token.id for token in tokenize(visible)]

    return PieceEncoder(encode_word)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabulary files.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    shifted = {byte: chr(256 + place) for place, byte in enumerate(others)}
    return {byte: chr(byte) for byte in printable} | shifted
