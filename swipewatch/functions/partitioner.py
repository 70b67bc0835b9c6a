"""Kafka's default partitioner for keyed messages: 32-bit MurmurHash2 of the key's UTF-8 bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rpad,
    shiftright,
    when,
)

# Kafka's seed and MurmurHash2's multiplier.
_SEED = 0x9747B28C
_MULTIPLIER = 0x5BD1E995


def _multiply(value: Column) -> Column:
    """Multiply modulo 2**32; a 32-bit value times the 31-bit multiplier cannot overflow a long."""
    return (value * _MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _xor_shift(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(shiftright(value, bits))


def kafka_key_hash(key: Column) -> Column:
    """Return Kafka's non-negative hash of `key`. The key's partition is this hash modulo the partition count."""
    # Split the key into hex-encoded 4-byte blocks; only the last block can be shorter.
    blocks = regexp_extract_all(F.hex(key), lit(".{2,8}"), 0)

    def mix_block(state: Column, block: Column) -> Column:
        little_endian = regexp_replace(
            rpad(block, 8, "0"), "(..)(..)(..)(..)", "$4$3$2$1"
        )
        value = conv(little_endian, 16, 10).cast("long")
        mixed = _multiply(state).bitwiseXOR(_multiply(_xor_shift(_multiply(value), 24)))
        return when(length(block) == 8, mixed).otherwise(
            _multiply(state.bitwiseXOR(value))
        )

    def finalize(state: Column) -> Column:
        return _xor_shift(_multiply(_xor_shift(state, 13)), 15).bitwiseAND(0x7FFFFFFF)

    return aggregate(
        blocks, octet_length(key).cast("long").bitwiseXOR(_SEED), mix_block, finalize
    )
