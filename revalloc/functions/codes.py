"""How bill lines write revenue codes, and how the two matching rules read them.

The code totals match ``code_text`` numerically (blanks, leading zeros and a
zero fraction are tolerated), while the account-region totals match it as text
against the code id in plain digits. Both are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits, optional point followed by digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def trimmed(code_text: Column) -> Column:
    return F.trim(code_text)


def is_number(code_text: Column) -> Column:
    """True when the text, blanks trimmed, is a number; NULL for NULL text."""
    return trimmed(code_text).rlike(NUMBER_PATTERN)


def numeric_code(code_text: Column) -> Column:
    """The integer the text denotes, or NULL when it is no integer code.

    '01101', ' 1101' and '1101.0' all give 1101; '1101.5', 'N/A' and NULL give
    NULL. Digits beyond the range of an int give NULL rather than an error.
    """
    value = F.when(is_number(code_text), trimmed(code_text).try_cast("decimal(38,9)"))
    return F.when(value == F.floor(value), value.try_cast("int"))


def plain_code_text(code_id: Column) -> Column:
    """The code id written in plain digits, the only form the text match accepts."""
    return code_id.cast("string")


def text_class(code_text: Column, known_code: Column) -> Column:
    """First matching class of how a line writes its code.

    ``known_code`` is true when the numeric reading names a revenue code.
    """
    t = code_text
    return (
        F.when(t.isNull(), F.lit("NULL"))
        .when(~is_number(t), F.lit("NOT_NUMERIC"))
        .when(~F.coalesce(known_code, F.lit(False)), F.lit("UNKNOWN_CODE"))
        .when(F.trim(t) != t, F.lit("BLANKS"))
        .when(t.contains("."), F.lit("DECIMAL"))
        .when(t.rlike("^[+-]?0"), F.lit("PADDED"))
        .otherwise(F.lit("PLAIN"))
    )
