"""Byte-pair encoding as a streaming transducer with a bounded lookahead.

Byte-pair encoding merges the best-ranked pair of neighbours first, so text
further right can change how earlier text is split.  But not from any distance:
each step of such an influence needs a better-ranked merge than the step before,
and the merge list limits how far a chain of them can reach.  ``lookahead``
computes that reach.  Tokens that end at least so far before the end of what
has been read are final and are emitted; memory does not grow with the text.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.tokens import PieceTable, byte_letters, load_tokenizer, piece_table, spaced_pieces

NEVER = 1 << 60
STEP = 1024


def lookahead(merges: list[tuple[str, str]]) -> int:
    """How many bytes after a token can still change it, for merges in rank order.

    A merge (left, right) is undone by a better-ranked one that takes the end of
    ``right`` away, together with what follows it; ``reach`` adds up what such
    chains have to read.
    """
    last_part = {left + right: right for left, right in merges}
    taken: dict[str, int] = {}  # by left part: the furthest that merges so far read beyond it
    for left, right in merges:
        reach, end = 0, right
        while end is not None:
            reach = max(reach, taken.get(end, 0))
            end = last_part.get(end)
        taken[left] = max(taken.get(left, 0), len(right) + reach)
    return max(taken.values(), default=0)


class Transducer:
    """Splits one token of the pre-split text (in ``byte_letters``) into vocabulary ids."""

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int]):
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.lookahead = lookahead(merges)
        self.id_bytes = {token: i.to_bytes(4, "little") for token, i in vocabulary.items()}

    def merge(self, text: str) -> list[str]:
        """Merge a short text completely, the best-ranked and then leftmost pair first."""
        rank = self.rank
        parts = list(text)
        ranks = [rank.get(pair, NEVER) for pair in zip(parts, parts[1:], strict=False)]
        while ranks:
            best = min(ranks)
            if best == NEVER:
                break
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            ranks.pop(i)
            if i < len(ranks):
                ranks[i] = rank.get((parts[i], parts[i + 1]), NEVER)
            if i:
                ranks[i - 1] = rank.get((parts[i - 1], parts[i]), NEVER)
        return parts

    def tokens(self, text: str) -> Iterator[str]:
        """The tokens of a text of any length, each as soon as it is stable."""
        at, window = 0, self.lookahead + STEP
        while len(text) - at > window:
            end = at + STEP
            for token in self.merge(text[at: at + window]):
                if at + len(token) > end:
                    break
                yield token
                at += len(token)
        yield from self.merge(text[at:])

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.id_bytes.__getitem__, self.tokens(text)))


class ByteCodec:
    """Encoder and decoder for a byte-level vocabulary in a tokenizers file."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        model = json.loads(tokenizer.to_str())["model"]
        transducer = Transducer([tuple(m) for m in model["merges"]], model["vocab"])
        self.table: PieceTable = piece_table(path, transducer.encode)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            known = all(letter in byte_of for letter in token)
            self.token_bytes[i] = bytes(byte_of[x] for x in token) if known else token.encode()

    def encode(self, text: str | None, part: int = 1 << 16) -> Iterator[bytes]:
        """The ids of a text as little-endian 32-bit integers, in chunks."""
        pieces = spaced_pieces(text or "")
        while some := list(islice(pieces, part)):
            yield self.table.ids(some)

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """The text of chunks of ids; a character may be spread over chunks.

        Bytes that are no valid UTF-8 become U+FFFD.
        """
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            data = map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
            yield characters.decode(b"".join(data))
        yield characters.decode(b"", final=True)


_codecs: dict[str, ByteCodec] = {}


def codec(path: str) -> ByteCodec:
    """The codec of a tokenizers file, loaded once per process."""
    if path not in _codecs:
        _codecs[path] = ByteCodec(path)
    return _codecs[path]


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every whole text, decode its ids again, and return digests of both.

    ``tokenizer_path`` is a tokenizers file with a byte-level vocabulary; by
    default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.  Returns
    doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers)
    and decoded_sha256.  NULL texts count as empty and have no tokens, repeated
    rows are kept, other columns are ignored, and an empty table gives no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(path)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids_digest, text_digest, size = hashlib.sha256(), hashlib.sha256(), 0

                def seen(chunks: Iterator[bytes]) -> Iterator[bytes]:
                    nonlocal size
                    for ids in chunks:
                        ids_digest.update(ids)
                        size += len(ids) // 4
                        yield ids

                for part in coder.decode(seen(coder.encode(text.as_py()))):
                    text_digest.update(part.encode())
                rows.append((size, ids_digest.hexdigest(), text_digest.hexdigest()))
            sizes, ids, texts = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
