"""Employee ID expressions.

The sending system numbers employees with plain digits (ID_A). The store
keys them as ``H`` + six digits + one check digit. The check digit doubles
the 1st, 3rd and 5th of the six digits (subtracting 9 from doubles above
9), sums all six and takes ``(10 - sum % 10) % 10``. This is *not* the
standard Luhn placement; it equals Luhn over the payload with a ``0``
spliced in before the check digit.

All functions return Spark ``Column`` expressions and stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error names reported when an ID cannot be converted.
MISSING_ID = "missing_id"
ID_TOO_LONG = "id_too_long"
BAD_ID = "bad_id"

# Byte limits of the exchange format: an H-form ID is at most 8 bytes,
# a raw numeric ID at most 20.
MAX_STORED_ID_BYTES = 8
MAX_RAW_ID_BYTES = 20

_DIGITS_ONLY = r"^[0-9]+\z"
_STANDARD_FORM = r"^H[0-9]{7}\z"


def trimmed_id(raw: Column) -> Column:
    """ID text with surrounding ASCII spaces removed (TABs are kept)."""
    return F.trim(raw)


def _digit(s: Column, pos: int) -> Column:
    # ascii() of a single digit minus '0'; never fails on odd input.
    return F.ascii(F.substring(s, pos, 1)) - F.lit(48)


def _doubled(s: Column, pos: int) -> Column:
    return F.ascii(F.translate(F.substring(s, pos, 1), "0123456789", "0246813579")) - F.lit(48)


def check_digit(six_digits: Column) -> Column:
    """Check digit (0-9, as int) of a six-digit payload string."""
    total = (
        _doubled(six_digits, 1)
        + _digit(six_digits, 2)
        + _doubled(six_digits, 3)
        + _digit(six_digits, 4)
        + _doubled(six_digits, 5)
        + _digit(six_digits, 6)
    )
    return (F.lit(10) - total % 10) % 10


def padded_payload(t: Column) -> Column:
    """Left-pad with zeros to six characters; longer input keeps its first six."""
    return F.lpad(t, 6, "0")


def id_error(raw: Column, strict: bool = False) -> Column:
    """Why ``raw`` cannot become a stored ID, or NULL when it can.

    ``strict`` refuses numeric IDs of more than six digits instead of
    cutting them to their first six.
    """
    t = trimmed_id(raw)
    nbytes = F.octet_length(t)
    is_h = t.startswith("H")
    chain = (
        F.when(raw.isNull() | (t == ""), F.lit(MISSING_ID))
        .when(is_h & (nbytes > MAX_STORED_ID_BYTES), F.lit(ID_TOO_LONG))
        .when(is_h, F.lit(None).cast("string"))
        .when(nbytes > MAX_RAW_ID_BYTES, F.lit(ID_TOO_LONG))
        .when(~t.rlike(_DIGITS_ONLY), F.lit(BAD_ID))
    )
    if strict:
        chain = chain.when(F.length(t) > 6, F.lit(ID_TOO_LONG))
    return chain.otherwise(F.lit(None).cast("string"))


def normalized_id(raw: Column, strict: bool = False) -> Column:
    """Stored form of a sender ID, or NULL when ``id_error`` is set.

    An ID that already starts with a capital ``H`` is kept as given
    (trimmed), without validation.
    """
    t = trimmed_id(raw)
    p = padded_payload(t)
    converted = F.concat(F.lit("H"), p, check_digit(p).cast("string"))
    return (
        F.when(id_error(raw, strict).isNotNull(), F.lit(None).cast("string"))
        .when(t.startswith("H"), t)
        .otherwise(converted)
    )


def is_standard_form(employee_id: Column) -> Column:
    """True for ``H`` followed by exactly seven ASCII digits."""
    return F.coalesce(employee_id.rlike(_STANDARD_FORM), F.lit(False))


def corrected_id(employee_id: Column) -> Column:
    """For a standard-form ID, the ID with the right check digit."""
    p = F.substring(employee_id, 2, 6)
    return F.concat(F.lit("H"), p, check_digit(p).cast("string"))


def has_valid_check_digit(employee_id: Column) -> Column:
    """True when a standard-form ID carries the right check digit."""
    return is_standard_form(employee_id) & (corrected_id(employee_id) == employee_id)


def legacy_id_a(employee_id: Column) -> Column:
    """ID_A as the export writes it: one leading ``H`` and then all leading
    zeros removed, NULL when nothing is left. The check digit stays."""
    stripped = F.regexp_replace(employee_id, r"^H?0*", "")
    return F.nullif(stripped, F.lit(""))


def sender_number(employee_id: Column) -> Column:
    """The true sender number of a standard-form ID (check digit dropped,
    leading zeros removed); other IDs fall back to ``legacy_id_a``."""
    number = F.nullif(F.regexp_replace(F.substring(employee_id, 2, 6), r"^0*", ""), F.lit(""))
    return F.when(is_standard_form(employee_id), number).otherwise(legacy_id_a(employee_id))
