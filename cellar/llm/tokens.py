"""Token ids of whole texts, the same as the tokenizers library gives.

Text repeats its words, and no token of the vocabularies used here reaches from
a word into the white space after it.  So each text is cut there, every
distinct piece is encoded once, and a text's ids are joined from a bounded
table of pieces.  This is several times faster than encoding each text anew.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import tiktoken
from tokenizers import Tokenizer

MAX_PIECES = 600_000
MAX_WORDS = 300_000
#: White space as Unicode defines it, which is what the tokenizers' patterns go by.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Printable ASCII and Latin-1 letters: for these the split into tokens is plain.
_LETTER = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_PLAIN_WORD = re.compile(f"[!-~{_LETTER}]+")
_PLAIN_PIECE = re.compile(f" ?[!-~{_LETTER}]+")
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
_WORD_TOKENS = re.compile(f"{_ENDINGS}|[{_LETTER}]+|[0-9]|[^0-9{_LETTER}]+")
_PIECE_TOKENS = re.compile(f"{_ENDINGS}| ?[{_LETTER}]+| ?[0-9]+| ?[^ 0-9{_LETTER}]+")


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others get the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def as_letters(token: str) -> str:
    """The UTF-8 bytes of a token in the characters of a byte-level vocabulary."""
    if token.isascii() and token.isalnum():
        return token
    letters = byte_letters()
    return "".join([letters[b] for b in token.encode()])


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizers file with truncation and padding off."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceTable(dict):
    """Ids (as little-endian 32-bit integers) by piece of text, made on first use.

    It starts over when it holds ``most`` pieces, so its memory stays bounded.
    """

    def __init__(self, encode: Callable[[str | bytes], bytes], most: int = MAX_PIECES):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str | bytes) -> bytes:
        ids = self[piece] = self.encode(piece)
        return ids

    def ids(self, pieces: list) -> bytes:
        """The ids of all pieces, one after another."""
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, pieces))

    def all_ids(self, pieces: Iterable, part: int = 1 << 18) -> bytes:
        """As ``ids`` for any number of pieces, in parts that keep the table bounded."""
        pieces, found = iter(pieces), []
        while some := list(islice(pieces, part)):
            found.append(self.ids(some))
        return b"".join(found)


class SteadyTable(PieceTable):
    """A table that keeps the first pieces it meets, which are the frequent ones, when it is full.

    Later pieces are encoded each time.
    """

    def __missing__(self, piece: str | bytes) -> bytes:
        ids = self.encode(piece)
        if len(self) < self.most:
            self[piece] = ids
        return ids

    def ids(self, pieces: list) -> bytes:
        return b"".join(map(self.__getitem__, pieces))

    def shrink(self, most: int = 30_000) -> None:
        """Keep the first ``most`` pieces only, so that an idle process holds little memory."""
        kept = dict(islice(self.items(), most))
        self.clear()
        self.update(kept)


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_table(path: str) -> SteadyTable:
    """Table for a lower-case tokenizer that drops white space; its pieces are words in UTF-8."""
    tokenizer = load_tokenizer(path)
    model = tokenizer.model

    def encode(word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN_WORD.fullmatch(text) and "<|" not in text:
            return _as_bytes([t.id for token in _WORD_TOKENS.findall(text.lower()) for t in model.tokenize(as_letters(token))])
        return _as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)

    return SteadyTable(encode, MAX_WORDS)


def word_ids(table: PieceTable, text: str | None) -> bytes:
    """Ids of a text under ``word_table``; NULL has none."""
    words = (text or "").encode().split()
    return table.ids(words) if len(words) < 1 << 18 else table.all_ids(words)


def piece_table(path: str, encode_token: Callable[[str], bytes] | None = None) -> PieceTable:
    """Table for a byte-level tokenizer that keeps white space; see ``spaced_ids``.

    ``encode_token`` gives the ids of one token of the split, written in
    ``byte_letters``; by default the tokenizer's own model does.
    """
    tokenizer = load_tokenizer(path)
    model, special = tokenizer.model, tokenizer.get_added_tokens_decoder()
    if encode_token is None:
        def encode_token(token: str) -> bytes:
            return _as_bytes([t.id for t in model.tokenize(token)])
    tokens = PieceTable(lambda token: encode_token(as_letters(token)))
    marks = re.compile("(" + "|".join(re.escape(t.content) for t in special.values()) + ")") if special else None
    mark_ids = {t.content: _as_bytes([i]) for i, t in special.items()}

    def split(text: str) -> bytes:
        return b"".join([encode_token(token) for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)])

    def encode(piece: str) -> bytes:
        if _PLAIN_PIECE.fullmatch(piece) and "<|" not in piece:
            return tokens.ids(_PIECE_TOKENS.findall(piece))
        parts = marks.split(piece) if marks else [piece]
        return b"".join([mark_ids[p] if p in mark_ids else split(p) for p in parts if p])

    return PieceTable(encode)


def spaced_pieces(text: str) -> Iterator[str]:
    """The text cut before every run of white space that follows something else."""
    return iter(_SPACED.findall(text)) if len(text) < 1 << 18 else (m[0] for m in _SPACED.finditer(text))


def spaced_ids(table: PieceTable, text: str | None) -> bytes:
    """Ids of a text under ``piece_table``; NULL has none."""
    text = text or ""
    return table.ids(_SPACED.findall(text)) if len(text) < 1 << 18 else table.all_ids(spaced_pieces(text))


#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a whole text to its ids under a byte-level vocabulary.

    The ids of the vocabulary must follow the order of its merges.
    """
    tokenizer = load_tokenizer(path)
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(byte_of[x] for x in token): i
             for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            ids = encoding.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:  # its pattern gives up on very long runs of white space
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4")

    return encode
