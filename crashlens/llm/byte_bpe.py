"""Byte-level BPE: encoding texts to token ids and back.

The vocabulary is a ``.tiktoken`` rank file.  A sentencepiece BPE model is
written directly from it: every token's bytes become characters, its score is
its negative rank and the normalisation is the identity, so merging the best
scored pair first equals merging the lowest rank first.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Splits a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_FIRST_CHAR = 0x100  # byte b is the character with code point 0x100 + b
_TO_CHARS = {b: _FIRST_CHAR + b for b in range(256)}
_KNOWN_CHARS = 5_000_000  # characters of encoded pieces that a worker keeps before it starts afresh
_ROWS_AT_ONCE, _IDS_AT_ONCE = 500, 1_000_000  # a worker hands results on after so many rows or ids


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n])


def read_ranks(data: bytes) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    pairs = (line.split() for line in data.splitlines() if line)
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    if [r for r, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must count up from 0 without gaps")
    return [token for _, token in ranked]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    normal, unknown = 1, 2
    out = bytearray()
    for rank, token in enumerate(tokens):
        piece = token.decode("latin-1").translate(_TO_CHARS).encode()
        out += _field(1, _field(1, piece) + _field(2, float(-rank)) + _field(3, normal))
    out += _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    bpe = 2
    trainer = _field(3, bpe) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    no_control_pieces = b"".join(_varint(n << 3) + b"\xff" * 9 + b"\x01" for n in (41, 42, 43))
    out += _field(2, trainer + no_control_pieces)
    # Identity: no character map, no dummy prefix, white space kept as it is.
    out += _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return bytes(out)


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, ranks: bytes):
        import regex
        import sentencepiece

        self.tokens = read_ranks(ranks)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self._split = regex.compile(SPLIT).findall
        self._known: dict[str, list[int]] = {}
        self._known_chars = 0

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; strings of special tokens are ordinary text."""
        pieces = self._split(text)
        if self._known_chars > _KNOWN_CHARS:
            self._known.clear()
            self._known_chars = 0
        new = list({piece for piece in pieces if piece not in self._known})
        if new:
            chars = [piece.encode().decode("latin-1").translate(_TO_CHARS) for piece in new]
            self._known.update(zip(new, self._model.encode(chars, num_threads=1)))
            self._known_chars += sum(map(len, new))
        return list(chain.from_iterable(map(self._known.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def _codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """The rank file at ``path``, from any store that Spark reads.

    The file holds one line per token of a fixed vocabulary and is sent to
    the workers with the task.
    """
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_texts(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text",
                 verify: bool = False) -> DataFrame:
    """``doc_id`` with the token ``ids`` of each whole text; a null or empty text has none.

    Each row is encoded on its own, so repeated rows give repeated results.
    With ``verify``, every text is decoded again, and the job fails unless
    that gives the same bytes.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            at, ids = 0, []
            for row, value in enumerate(batch.column(1)):
                whole = value.as_py() or ""
                found = codec.encode(whole)
                if verify and codec.decode(found) != whole.encode():
                    raise ValueError(f"decoding document {batch.column(0)[row]} does not give its text")
                ids.append(np.array(found, np.int32))
                if len(ids) == _ROWS_AT_ONCE or len(ids[-1]) > _IDS_AT_ONCE or row + 1 == batch.num_rows:
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), lists], ["doc_id", "ids"])
                    at, ids = row + 1, []

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_tokens(tokens: DataFrame, ranks: bytes, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id`` with the ``text`` that the token ids of each row stand for.

    Null or missing ids give an empty text.  Ids that stop within a character
    give the replacement character there.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            texts = [codec.decode(x.as_py() or []).decode(errors="replace") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = tokens.schema[doc_id].dataType.simpleString()
    return tokens.select(doc_id, ids).mapInArrow(decode, f"doc_id {kind}, text string")


def round_trips(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the number of tokens and digests of the ids and of the decoded bytes.

    Encodes and decodes in one pass and keeps only the digests: ``ids_sha256``
    of the decimal ids joined by commas, ``decoded_sha256`` of the bytes.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for value in batch.column(1):
                ids = codec.encode(value.as_py() or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        check, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
