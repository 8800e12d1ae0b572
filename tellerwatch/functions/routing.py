"""Kafka's default partitioner for keyed messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The MurmurHash2 multiplier and the seed used by Kafka.
_MULTIPLIER = 0x5BD1E995
_SEED = 0x9747B28C


def broker_partition(key: Column, num_partitions: int) -> Column:
    """Return the partition that Kafka's default partitioner assigns to the binary key."""
    if num_partitions < 1:
        raise ValueError("a topic needs at least one partition")
    return murmur2(key).bitwiseAND(0x7FFFFFFF) % num_partitions


def murmur2(data: Column) -> Column:
    """Compute the unsigned 32-bit MurmurHash2 of a binary column."""
    num_bytes = F.length(data)

    def read_big_endian_word(index: Column) -> Column:
        hex_digits = F.rpad(F.hex(F.substring(data, 4 * index + 1, 4)), 8, "0")
        return F.conv(hex_digits, 16, 10).cast("bigint")

    def mix_word(acc: Column, word: Column) -> Column:
        block_hash = _multiply_uint32(acc).bitwiseXOR(
            _multiply_uint32(_xor_shift(_multiply_uint32(word["value"]), 24))
        )
        tail_hash = _multiply_uint32(acc.bitwiseXOR(word["value"]))
        return (
            F.when(word["bytes"] >= 4, block_hash)
            .when(word["bytes"] > 0, tail_hash)
            .otherwise(acc)
        )

    words = F.transform(
        F.transform(
            F.sequence(F.lit(0), F.shiftright(num_bytes, 2)), read_big_endian_word
        ),
        lambda word, i: F.struct(
            _swap_bytes(word).alias("value"), (num_bytes - 4 * i).alias("bytes")
        ),
    )
    initial_hash = F.lit(_SEED).bitwiseXOR(num_bytes)
    return F.aggregate(
        words,
        initial_hash,
        mix_word,
        lambda acc: _xor_shift(_multiply_uint32(_xor_shift(acc, 13)), 15),
    )


def _multiply_uint32(value: Column) -> Column:
    return (value * _MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _xor_shift(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(F.shiftright(value, bits))


def _swap_bytes(word: Column) -> Column:
    shifts = (0, 8, 16, 24)
    return sum(
        F.shiftleft(F.shiftright(word, shift).bitwiseAND(0xFF), 24 - shift)
        for shift in shifts
    )
