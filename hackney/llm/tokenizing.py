"""Exact byte-level BPE encoding at the speed of a dictionary lookup.

A byte-level BPE tokenizer first cuts a text into words, and a word's ids never
depend on its neighbours. Encoding therefore splits a text only where the
tokenizer itself always cuts (between a character and the white space after it,
and between a word and the punctuation that ends it), asks the tokenizer for
each distinct piece once, and joins the remembered ids.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

END_ID = 0
ID_BYTES = 4

# Unicode white space, as the tokenizer's splitting pattern understands it.
WHITE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
         "\u2028\u2029\u202f\u205f\u3000")
_CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_CUT = re.compile(f"[^{WHITE}][{WHITE}]")
_BEFORE_SPACE = [w + " " for w in WHITE]
_ASCII_BEFORE_SPACE = [w + " " for w in WHITE if w < "\x7f"]
_TAIL = ".,;:!?#$%&*|"
_SLICE_CHARS = 1 << 20


class _Remembered(dict):
    """Ids by piece of text, in two generations so that memory is bounded.

    When the younger generation is full, the older one is forgotten; pieces that are
    still in use move back to the younger.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self._encode, self._limit, self._older = encode, limit, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode(piece)
        if len(piece) <= 48:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class TextEncoder:
    """Encodes whole texts.

    Control strings inside a text count as ordinary text, unless ``control_ids`` asks for
    their own ids. Texts that hold one then go to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 400_000, control_ids: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = not control_ids
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._controls = [t.content for t in added if control_ids or not t.special]
        self._model = self._tokenizer.model
        self._packed = [struct.pack("<I", i) for i in range(self._tokenizer.get_vocab_size())]
        self._stems = _Remembered(self._ask, remembered)
        self._spaced = _Remembered(self._after_space, remembered)

    def _ask(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():
            return self._merged(piece)
        return self._plain(piece)

    def _plain(self, text: str) -> bytes:
        return b"".join([self._packed[i] for i in self._tokenizer.encode(text, add_special_tokens=False).ids])

    def _merged(self, word: str) -> bytes:
        """The ids of one word of letters, with or without a space before it, straight from the merges."""
        letters = word.replace(" ", _BYTE_LETTERS[32]) if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return b"".join([self._packed[t.id] for t in self._model.tokenize(letters)])

    def _after_space(self, part: str) -> bytes:
        if part.isalpha():
            return self._merged(" " + part)
        stem = part.rstrip(_TAIL)
        if len(stem) < len(part) and stem.isalpha():
            return self._spaced[stem] + self._stems[part[len(stem):]]
        line, _, following = part.partition("\n")
        if line and following[:1].strip():  # a lone line break is a word of its own
            return self._spaced[line] + self._stems["\n"] + self._pieces(following)
        return self._pieces(" " + part)

    def _chunk(self, chunk: str) -> bytes:
        stem = chunk.rstrip(_TAIL)
        if len(stem) < len(chunk) and stem[-1:].isalnum():
            return self._stems[stem] + self._stems[chunk[len(stem):]]
        return self._stems[chunk]

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self._chunk, _CHUNKS.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for NULL."""
        if not text:
            return b""
        if any(control in text for control in self._controls):
            return self._plain(text)
        return b"".join(map(self._encode_slice, slices(text)))

    def _encode_slice(self, text: str) -> bytes:
        pairs = _ASCII_BEFORE_SPACE if text.isascii() else _BEFORE_SPACE
        if any(pair in text for pair in pairs):
            return self._pieces(text)
        first, *rest = text.split(" ")
        return self._pieces(first) + b"".join(map(self._spaced.__getitem__, rest))


def slices(text: str, size: int = _SLICE_CHARS) -> Iterator[str]:
    """The text in slices of about ``size`` characters, cut where encoding allows."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start() + 1]
        start = cut.start() + 1
    yield text[start:] if start else text


def default_tokenizer() -> str:
    """The tokenizer file used unless a job names another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's definition (a file of fixed size) for every executor."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


_encoders: dict[tuple[int, bool], TextEncoder] = {}


def encoder_for(definition: Broadcast, control_ids: bool = False) -> TextEncoder:
    """One encoder per Python worker, so that tasks share what it remembers."""
    key = hash(definition.value), control_ids
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition.value, control_ids=control_ids)
    return _encoders[key]
