"""Byte-level BPE encoding and decoding using a sentencepiece model built from a table of token ranks.

Each token becomes a piece whose characters represent its bytes and whose score is its negated rank.
sentencepiece merges the highest-scoring pair first and the leftmost on ties, which matches rank-based BPE.
Identity normalisation leaves the text otherwise unchanged. No shuffle is required.
"""

import struct
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from swipewatch.llm.batches import (
    WordCache,
    cut_before_spaces,
    lists,
    sizes_to_offsets,
    pack_binary,
    to_struct_array,
    unpack_binary,
    whole_texts,
)
from swipewatch.llm.columns import cache_per_worker, make_text_udf, sanitised_text
from swipewatch.llm.tables import MULTILINGUAL_RANKS, read_ranked_tokens

# The pre-tokenisation regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b. These are all letters, so sentencepiece treats none as whitespace or special.
_BYTE_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_PIECE_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_PIECE.items()}
_UNKNOWN_PIECE_TYPE = _BPE_MODEL_TYPE = 2


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_PIECE)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_proto_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a sentencepiece `ModelProto` with ranks as token ids. The unused unknown piece comes last."""
    pieces = [
        _encode_proto_field(1, _token_to_piece(token).encode())
        + _encode_proto_field(2, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_proto_field(1, b"<unk>") + _encode_proto_field(3, _UNKNOWN_PIECE_TYPE)
    )
    trainer_spec = _encode_proto_field(3, _BPE_MODEL_TYPE)
    no_dummy_prefix = _encode_proto_field(3, 0)
    keep_whitespace = _encode_proto_field(4, 0)
    normaliser_spec = (
        _encode_proto_field(1, b"identity") + no_dummy_prefix + keep_whitespace
    )
    return (
        b"".join(_encode_proto_field(1, piece) for piece in pieces)
        + _encode_proto_field(2, trainer_spec)
        + _encode_proto_field(3, normaliser_spec)
    )


class BpeCodec:
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self._model.unk_id()
        pieces = self._model.id_to_piece(list(range(self.size)))
        self._ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._tokens = pa.array(
            [piece.translate(_PIECE_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.large_binary(),
        )
        # Unlike Python's regex engines, this one uses the same Unicode tables as tiktoken.
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._cut = cut_before_spaces if pattern == SPLIT_PATTERN else whole_texts
        self._cache = WordCache(lambda words: map(self._encode_word, words), np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return lists(*self._cache(self._cut(texts)))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, offsets = unpack_binary(self._tokens.take(id_lists.flatten()))
        return pack_binary(
            data, offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0))]
        ).cast(pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning its token `ids` and `decoded` bytes."""
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))

    def _encode_word(self, word: bytes) -> bytes:
        ids = array("i")
        for pre_token, _ in self._splitter.pre_tokenize_str(word.decode()):
            piece = _token_to_piece(pre_token.encode())
            # A pre-token in the vocabulary maps directly to its id, even if no merge sequence produces it.
            ids.extend(
                [self._ranks[piece]]
                if piece in self._ranks
                else self._model.encode(piece)
            )
        return ids.tobytes()


def encode(
    docs: DataFrame, ranks_path: str = MULTILINGUAL_RANKS, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, without special tokens.

    Rows are encoded independently: null and duplicate document ids pass through, and null or empty text has
    no tokens. Other columns are ignored, and empty input produces no rows.

    Args:
        docs: The documents to encode.
        ranks_path: Path to a `.tiktoken` file.
        pattern: The pre-tokenisation regex; each match is encoded separately.
    """
    model = serialise_model(read_ranked_tokens(ranks_path))
    encode_udf = make_text_udf(
        docs.sparkSession, lambda: BpeCodec(model, pattern).encode, "array<int>"
    )
    return docs.select("doc_id", encode_udf(sanitised_text()).alias("ids"))


def decode(encoded: DataFrame, ranks_path: str = MULTILINGUAL_RANKS) -> DataFrame:
    """Decode each row's token `ids`, returning its `doc_id` and `decoded` bytes.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    model = serialise_model(read_ranked_tokens(ranks_path))
    get_codec = cache_per_worker(encoded.sparkSession, lambda: BpeCodec(model))

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return encoded.select("doc_id", decode_udf("ids").alias("decoded"))


def round_trip(
    docs: DataFrame, ranks_path: str = MULTILINGUAL_RANKS, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in a single Python UDF, returning each row's `doc_id`, `ids` and `decoded` bytes."""
    model = serialise_model(read_ranked_tokens(ranks_path))
    round_trip_udf = make_text_udf(
        docs.sparkSession,
        lambda: BpeCodec(model, pattern).round_trip,
        "ids array<int>, decoded binary",
    )
    return docs.select("doc_id", round_trip_udf(sanitised_text()).alias("both")).select(
        "doc_id", "both.*"
    )
