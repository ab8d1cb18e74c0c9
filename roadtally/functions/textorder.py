"""Text maximum through a hash aggregate.

Spark compares text by its UTF-8 bytes, but an aggregate that keeps text
(``max`` of a string) can only run sort-based. Short codes are therefore
mapped to a ``long`` whose order equals their byte order: the first
``PREFIX_BYTES`` bytes, zero-padded, then the length (0..PREFIX_BYTES, or
LONG_MARK for longer text). ``max`` of those keys runs in a hash aggregate
and decodes back to the exact text. Longer text (which severity codes never
are) is resolved exactly by :func:`long_text_maximum` over those rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_BYTES = 6
LONG_MARK = PREFIX_BYTES + 1  # length field of text longer than PREFIX_BYTES
_HEX_DIGITS = 2 * PREFIX_BYTES


def text_order_key(c: Column) -> Column:
    """Order-preserving ``long`` key of text; NULL stays NULL."""
    prefix = F.rpad(F.substring(F.hex(c), 1, _HEX_DIGITS), _HEX_DIGITS, "0")
    return (F.conv(prefix, 16, 10).cast("long") * 8
            + F.least(F.octet_length(c), F.lit(LONG_MARK)))


def is_long_key(key: Column) -> Column:
    """True when the key stands for text longer than the encoded prefix."""
    return (key % 8) == LONG_MARK


def text_of_key(key: Column) -> Column:
    """The exact text of a key of short text; NULL for long-text keys."""
    length = (key % 8).cast("int")
    digits = F.lpad(F.hex(F.shiftright(key, 3)), _HEX_DIGITS, "0")
    return F.when(~is_long_key(key),
                  F.decode(F.unhex(digits.substr(F.lit(1), length * 2)), "UTF-8"))


def is_long_text(c: Column) -> Column:
    """True for text longer than the encoded prefix."""
    return F.octet_length(c) > PREFIX_BYTES


def long_text_maximum(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Exact text maximum per key over the rows whose text is long."""
    return (df.where(is_long_text(F.col(value)))
            .groupBy(key).agg(F.max(value).alias(alias)))


def resolve_maximum(max_key: Column, long_max: Column) -> Column:
    """The text maximum from the key maximum and the long-text maximum.

    When the largest key is a long-text key, every shorter text is smaller,
    so the answer is the largest long text.
    """
    return F.when(is_long_key(max_key), long_max).otherwise(text_of_key(max_key))
