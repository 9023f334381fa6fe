"""Column expressions for cleaning, comparing and fingerprinting text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    btrim,
    char_length,
    coalesce,
    isnotnull,
    lit,
    nullif,
    octet_length,
    rlike,
    sha2,
    struct,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)

ColumnOrName = Column | str

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_ASCII_WHITESPACE = "".join(filter(str.isascii, _WHITESPACE))


def is_ascii(text: ColumnOrName) -> Column:
    return octet_length(text) == char_length(text)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace. Null stays null and blank text becomes ''.

    Trim cost grows with the size of the character set, so ASCII text uses the smaller ASCII set.
    """
    return btrim(text, when(is_ascii(text), _ASCII_WHITESPACE).otherwise(_WHITESPACE))


def blank_to_null(text: ColumnOrName) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return nullif(trim_whitespace(text), lit(""))


def is_filled(text: ColumnOrName) -> Column:
    """Return True if the text is neither null nor blank. Never returns null."""
    return coalesce(trim_whitespace(text) != "", lit(False))


def trim_or_default(text: ColumnOrName, default: str) -> Column:
    """Return the trimmed text, or `default` if it is null or blank."""
    return coalesce(blank_to_null(text), lit(default))


def exceeds_length(text: ColumnOrName, max_length: int) -> Column:
    """Return True if the trimmed text has more than `max_length` code points. Never returns null.

    The byte length check does not scan the string and lets nearly all values skip the trim.
    """
    trimmed_length = char_length(btrim(text, lit(_WHITESPACE)))
    return (
        isnotnull(text)
        & (octet_length(text) > max_length)
        & (trimmed_length > max_length)
    )


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only, which preserves length and is locale-independent."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def is_failed(status: ColumnOrName) -> Column:
    """Return True if a manually entered status is FAILED, ignoring ASCII case. Never returns null."""
    return isnotnull(status) & rlike(status, lit(r"(?i)\AFAILED\z"))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Compute a SHA-256 digest to shuffle in place of the full values. Null and '' hash differently."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def set_fingerprint(*columns: ColumnOrName) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit hash.

    Partial aggregation runs map-side in constant space, so groups are never collected, whatever their size.
    """
    return struct(
        *(
            bit_xor(xxhash64(lit(half), *columns)).alias(half)
            for half in ("high", "low")
        )
    )
