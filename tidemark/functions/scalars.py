"""Scalar column expressions: name-based ids, seeded draws, card numbers and
32-bit wrapping. Everything here is a built-in Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def wrap_int32(total: Column) -> Column:
    """A 64-bit total reduced modulo 2^32 into the signed 32-bit range.

    Equals adding the terms one by one in a wrapping 32-bit accumulator.
    """
    return (F.pmod(total.cast("long") + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")


def in_int32(total: Column) -> Column:
    return total.between(INT32_MIN, INT32_MAX)


def _uuid_from_hex(hex32: Column, version: str) -> Column:
    """Format 32 lower-case hex digits as a UUID of the given version.

    Hex digit 13 becomes the version and digit 17 gets the variant bits 10
    (8 + digit mod 4), as in RFC 4122.
    """
    d17 = F.lower(F.hex(F.lit(8) + F.pmod(F.conv(F.substring(hex32, 17, 1), 16, 10).cast("int"), F.lit(4))))
    return F.concat(
        F.substring(hex32, 1, 8), F.lit("-"),
        F.substring(hex32, 9, 4), F.lit("-"),
        F.lit(version), F.substring(hex32, 14, 3), F.lit("-"),
        d17, F.substring(hex32, 18, 3), F.lit("-"),
        F.substring(hex32, 21, 12),
    )


def name_uuid(text: Column) -> Column:
    """Name-based (version 3) UUID of a text: MD5 of its UTF-8 bytes, no namespace.

    The text is used as stored: case, white space and Unicode form change the id.
    """
    return _uuid_from_hex(F.md5(F.encode(text, "UTF-8")), "3")


def draw(seed: Column | int, field: str, row_no: Column) -> Column:
    """A repeatable non-negative 60-bit draw for (seed, field, row).

    Hashing the row number instead of calling ``rand`` makes the output
    independent of partitioning and cluster size.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    key = F.concat_ws(":", seed_col.cast("string"), F.lit(field), row_no.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def random_uuid(seed: Column | int, field: str, row_no: Column) -> Column:
    """A version-4 UUID drawn from (seed, field, row), lower-case text."""
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    key = F.concat_ws(":", seed_col.cast("string"), F.lit(field), row_no.cast("string"))
    return _uuid_from_hex(F.md5(key), "4")


def draw_int(seed: Column | int, field: str, row_no: Column, lo: int, hi: int) -> Column:
    """An int from lo to hi, both included."""
    return (F.lit(lo) + F.pmod(draw(seed, field, row_no), F.lit(hi - lo + 1))).cast("int")


def luhn_check_digit(payload: Column, length: int) -> Column:
    """The Luhn check digit that completes a payload of ``length`` digits.

    Counting from the right of the completed number, the check digit is
    position 1, so payload digits at even positions from the right are doubled.
    """
    terms = []
    for i in range(1, length + 1):
        d = F.substring(payload, i, 1).cast("int")
        doubled = (length - i) % 2 == 0
        if doubled:
            terms.append(F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2))
        else:
            terms.append(d)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10)).cast("string")


def card_number(seed: Column | int, row_no: Column, digits: int = 16) -> Column:
    """A ``digits``-long card number passing the Luhn check, drawn from (seed, row)."""
    body = F.lpad(F.pmod(draw(seed, "card_number", row_no), F.lit(10 ** (digits - 1))).cast("string"),
                  digits - 1, "0")
    return F.concat(body, luhn_check_digit(body, digits - 1))


def card_digits(card: Column) -> Column:
    """The card number with every ASCII space and hyphen removed, nothing else changed."""
    return F.regexp_replace(card, "[ -]", "")


def card_valid(card: Column) -> Column:
    """12 to 19 ASCII digits (after removing spaces and hyphens) passing the Luhn check."""
    digits = card_digits(card)
    return (
        F.coalesce(digits.rlike(r"^[0-9]{12,19}\z"), F.lit(False))
        & F.coalesce(F.call_function("luhn_check", digits), F.lit(False))
    )


UUID_TEXT = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def is_uuid_text(text: Column) -> Column:
    """36 characters of lower-case hex digits and hyphens in 8-4-4-4-12 form."""
    return F.coalesce(text.rlike(UUID_TEXT), F.lit(False))
