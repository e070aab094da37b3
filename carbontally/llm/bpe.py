"""Byte-level BPE backed by SentencePiece, using a model built directly from a ranks file.

SentencePiece operates on characters and always merges the pair that forms the highest-scoring piece. Mapping each
byte to a character and scoring each piece by its negative rank reproduces the merge order of byte-level BPE.
"""

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbontally.llm.arrays import build_list_array, iter_text_batches
from carbontally.llm.frames import pack_row, unpack_row

# Regex that splits text into pre-tokens. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken splits text using Unicode 16 and treats them as
# unassigned, whereas the regex package recognises them.
_POST_UNICODE_16_CHARS = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)
# The first character class is a cheap prefilter that lets most characters skip the long list.
_POST_UNICODE_16_PATTERN = re.compile(rf"[^\0-\u0557](?<=[{_POST_UNICODE_16_CHARS}])")

# Map bytes to letters starting at U+0100, none of which SentencePiece treats as whitespace or control characters.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from SentencePiece's ModelProto.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_TYPE_UNKNOWN, _MODEL_TYPE_BPE = 2, 2

_PRE_TOKEN_CACHE_SIZE = 200_000
_DECODE_BATCH_SIZE = 256


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece ``model`` whose piece ids are the BPE ranks, and its pre-tokenisation ``pattern``."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Build a tokenizer from a mapping of tokens to ranks.

        Ranks must be contiguous from 0, and every single byte must have a token so that any text can be encoded.
        """
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "A byte-level vocabulary needs ranks without gaps and a token for every byte."
            )
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, _token_to_piece(token).encode())
            + _encode_protobuf_field(_PIECE_SCORE, -float(ranks[token]))
            for token in sorted(ranks, key=ranks.get)
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
        )
        disabled_options = (
            _encode_protobuf_field(option, 0)
            for option in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
        )
        model_fields = [
            *(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces),
            _encode_protobuf_field(
                _MODEL_TRAINER,
                _encode_protobuf_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE),
            ),
            _encode_protobuf_field(
                _MODEL_NORMALIZER,
                _encode_protobuf_field(_NORMALIZER_NAME, b"identity")
                + b"".join(disabled_options),
            ),
        ]
        return cls(b"".join(model_fields), pattern)

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. Executors do not need access to the file."""
        with open(path, "rb") as ranks_file:
            entries = [line.split() for line in ranks_file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def pieces(self) -> list[str]:
        """Return the model's pieces in id order, excluding the unused ``<unk>`` piece."""
        processor = self.processor()
        return processor.id_to_piece(list(range(processor.unk_id())))


class _Encoder:
    """Per-task encoder. Keeps a bounded cache of token ids by pre-token, since most pre-tokens recur."""

    def __init__(self, tokenizer: Tokenizer):
        self._processor = tokenizer.processor()
        self._ids_of_pieces = {
            piece: token_id for token_id, piece in enumerate(tokenizer.pieces())
        }
        self._pattern = regex.compile(tokenizer.pattern)
        self._known: dict[str, bytes] = {}

    def _pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens. Post-Unicode 16 characters are masked with U+FFFD so they match as symbols."""
        if text.isascii() or not _POST_UNICODE_16_PATTERN.search(text):
            return self._pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(
                _POST_UNICODE_16_PATTERN.sub("\ufffd", text)
            )
        ]

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        if len(self._known) > _PRE_TOKEN_CACHE_SIZE:
            self._known.clear()
        pre_tokenized = [
            self._pre_tokens(text.decode(errors="replace")) for text in texts
        ]
        cache_misses = list(
            set(chain.from_iterable(pre_tokenized)).difference(self._known)
        )
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in cache_misses]
        for pre_token, piece, merged_ids in zip(
            cache_misses, pieces, self._processor.encode(pieces, num_threads=1)
        ):
            # A pre-token that is in the vocabulary encodes as one token, even if no merge sequence produces it.
            ids = (
                [self._ids_of_pieces[piece]]
                if piece in self._ids_of_pieces
                else merged_ids
            )
            self._known[pre_token] = struct.pack(f"<{len(ids)}i", *ids)
        encoded = [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]
        return build_list_array(
            np.array([len(ids) // 4 for ids in encoded]),
            np.frombuffer(b"".join(encoded), "<i4"),
        )


class _Decoder:
    """Decodes token ids to bytes by reversing the byte-to-character mapping of the model's pieces."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokens = pa.array(
            [
                piece.translate(_CHAR_TO_BYTE).encode("latin-1")
                for piece in tokenizer.pieces()
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(
                build_list_array(lengths, self._tokens.take(valid_ids)), b""
            ),
            None,
        )


def tokenize(docs: DataFrame, tokenizer: Tokenizer, digests: bool = False) -> DataFrame:
    """Replace ``text`` with its ``token_ids`` and their count ``n_tokens``, without truncation or special tokens.

    If ``digests`` is set, also add ``decoded_sha256``, the hash of the bytes decoded back from the ids, and
    ``ids_sha256``, the hash of the ids as little-endian 32-bit integers.

    Rows are encoded independently, without a shuffle, so document ids may be null or duplicated. Null or empty text
    has no tokens, and empty input produces empty output. Existing columns named like the outputs are overwritten.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer)
        decoder = _Decoder(tokenizer) if digests else None
        for batch in batches:
            remaining_rows = batch["row"]
            for texts in iter_text_batches(batch["text"]):
                ids = encoder.encode(texts)
                results = {
                    "row": remaining_rows[: len(texts)],
                    "token_ids": ids,
                    "n_tokens": ids.value_lengths().cast("int64"),
                }
                if decoder:
                    results["ids_sha256"] = [
                        hashlib.sha256(row_ids.values.to_numpy()).hexdigest()
                        for row_ids in ids
                    ]
                    results["decoded_sha256"] = [
                        hashlib.sha256(decoded.as_py()).hexdigest()
                        for decoded in decoder.decode(ids)
                    ]
                yield pa.record_batch(results)
                remaining_rows = remaining_rows[len(texts) :]

    result_ddl = (
        "token_ids array<int>, n_tokens bigint"
        + digests * ", ids_sha256 string, decoded_sha256 string"
    )
    input_df = docs.select(pack_row(docs, without_text=True), "text")
    schema = StructType([input_df.schema["row"], *StructType.fromDDL(result_ddl)])
    return unpack_row(input_df.mapInArrow(encode_partition, schema)).drop("text")


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode token ids to bytes. Returns null if the array is null or contains an out-of-vocabulary id."""
    decoder = _Decoder(tokenizer)

    @F.arrow_udf("binary")
    def decode_token_ids(id_lists: pa.Array) -> pa.Array:
        offsets = range(0, len(id_lists), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                decoder.decode(id_lists.slice(offset, _DECODE_BATCH_SIZE))
                for offset in offsets
            ]
        )

    return decode_token_ids(ids)
