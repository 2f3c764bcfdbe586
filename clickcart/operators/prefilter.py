"""Dropping rows that a join will not need, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def likely_among(frame: DataFrame, wanted: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Drop most rows whose key is not among the wanted ones, without a shuffle.

    ``keys`` maps columns of ``frame`` to those of ``wanted``; both must have
    the same types.  Every wanted key sets one of 2 ** 26 bits, chosen by its
    hash, and rows whose bit is not set go.  No wanted row is lost, and some
    others stay, so a join has to follow; it then moves few rows that it
    doesn't need.  The broadcast bits are at most 2 ** 20 rows of two numbers,
    however many keys there are; where keys set nearly all of them, nearly all
    rows stay.
    """
    def word(columns) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*columns), 44)

    def bit(columns) -> Column:
        place = F.xxhash64(*columns).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    bits = wanted.groupBy(word(keys.values()).alias("wanted_word")).agg(
        F.bit_or(bit(keys.values())).alias("wanted_bits"))
    hit = (word(keys) == F.col("wanted_word")) & (F.col("wanted_bits").bitwiseAND(bit(keys)) != 0)
    return frame.join(F.broadcast(bits), hit, "left_semi")
