"""Byte-pair encoding inside Spark tasks, one cached lookup per word."""

from __future__ import annotations

import base64
import functools
import gc
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Text that stands for one id of its own wherever it occurs.
SPECIAL = {"<|endoftext|>": 50256}
#: The Unicode white-space characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_INNER_BLANK = re.compile(f" (?![^{SPACE}])")
#: Entries of the caches of words and of their pieces, some 100 bytes each.
CACHED_WORDS = 700_000
CACHED_PIECES = 100_000


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file's bytes (about 1 MB), read once where the job is set up and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as fh:
        return fh.read()


@functools.cache
def piece_pattern(last: int) -> re.Pattern:
    """The vocabulary's split rule: contractions, then letters, numbers or symbols after an optional blank, then white space.

    ``re`` has no class for number characters beyond decimal digits, so those up to the code point
    ``last`` are listed from the Unicode database. Listing those over U+FFFF too makes matching slow.
    """
    numbers = "".join(re.escape(chr(c)) for c in range(128, last + 1) if unicodedata.category(chr(c)) in ("Nl", "No"))
    return re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[^\W\d_{numbers}]+| ?[\d{numbers}]+| ?(?:[^\w{SPACE}]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def split_pieces(text: str) -> list[str]:
    parts = [text]
    for special in SPECIAL:
        if special in text:
            parts = [x for part in parts for y in part.split(special) for x in (special, y)][1:]
    wide = len(text.encode("utf-16-le", "surrogatepass")) > 2 * len(text)
    find = piece_pattern(sys.maxunicode if wide else 0xFFFF).findall
    return find(text) if len(parts) == 1 else [x for part in parts for x in ([part] if part in SPECIAL else find(part))]


class _Cache(dict):
    """Computes a missing key's value once; emptied when full, so a worker's memory stays bounded."""

    def __init__(self, compute: Callable[[str], bytes], most: int):
        self.compute, self.most = compute, most

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        value = self.compute(key)
        if len(key) < 64:
            self[key] = value
        return value


class _Coder:
    """Joins the codes of a text's pieces, looked up by blank-separated words first and by pieces for new words."""

    def __init__(self, code: Callable[[str], bytes], cached_words: int):
        self.piece = _Cache(code, CACHED_PIECES).__getitem__
        self.word = _Cache(lambda word: self.by_pieces(" " + word), cached_words).__getitem__

    def by_pieces(self, text: str) -> bytes:
        return b"".join(map(self.piece, split_pieces(text)))

    def __call__(self, text: str) -> bytes:
        if _INNER_BLANK.search(text) or any(special in text for special in SPECIAL):
            return self.by_pieces(text)
        first, *rest = text.split(" ")  # a blank before other characters than white space always starts a piece
        return self.by_pieces(first) + b"".join(map(self.word, rest))


class Encoder:
    """Encodes texts to token ids, or to the character spans of their tokens."""

    def __init__(self, vocabulary: bytes, cached_words: int = CACHED_WORDS):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        widths = {rank: len(token) for token, rank in tokens.items()}
        encode = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=tokens, special_tokens={}).encode_ordinary
        #: The text's token ids as unsigned 32-bit numbers in this machine's byte order, which is little-endian wherever Spark's workers run.
        self.ids = _Coder(lambda piece: array("I", [SPECIAL[piece]] if piece in SPECIAL else encode(piece)).tobytes(), cached_words)
        #: One byte for each token: how many of the text's UTF-8 bytes it covers.
        self.widths = _Coder(lambda piece: bytes([len(piece)] if piece in SPECIAL else [widths[i] for i in encode(piece)]), cached_words)

    def spans(self, text: str) -> np.ndarray:
        """The first character that each token touches and the one after its last; tokens that share a character overlap there."""
        widths = np.frombuffer(self.widths(text), np.uint8).astype(np.int64)
        ends = np.cumsum(widths)
        starts = ends - widths
        if not text.isascii():
            encoded = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            character = np.cumsum((encoded & 0xC0) != 0x80) - 1
            starts, ends = character[starts], character[ends - 1] + 1
        return np.column_stack((starts, ends))


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: bytes, cached_words: int = CACHED_WORDS) -> Encoder:
    """One encoder per Python worker; its cache serves all tasks that the worker runs."""
    return Encoder(vocabulary, cached_words)


def forget_encoders() -> None:
    """Gives back what this worker's encoders hold, over 100 MB, before tasks that need none. Spark keeps Python workers from job to job."""
    if encoder.cache_info().currsize:
        encoder.cache_clear()
        gc.collect()  # an encoder and its caches refer to each other
