"""Typing of landed text.

Landed files deliver every value as text. Conforming gives each column its
declared type with one strict rule per type, applied to the value with its
surrounding blanks trimmed:

* date    -- a valid ISO ``yyyy-MM-dd`` calendar date (``2024-02-30`` and
  ``31/12/2023`` are not);
* int     -- an optional minus sign and digits that fit in 32 bits;
* boolean -- ``true`` or ``false`` in any letter case;
* string  -- kept exactly as landed, blanks and case included.

Anything else becomes NULL, so junk never raises under ANSI mode and never
silently turns into a wrong value (``'1,200'`` is not 1, ``'+5'`` is not 5).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, IntegerType,
                               StringType)

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_PATTERN = r"^-?[0-9]+$"


def _trimmed(value: Column | str) -> Column:
    return F.trim(F.col(value) if isinstance(value, str) else value)


def to_date_strict(value: Column | str) -> Column:
    """ISO calendar date or NULL."""
    text = _trimmed(value)
    return F.when(text.rlike(ISO_DATE_PATTERN),
                  F.try_to_date(text, "yyyy-MM-dd"))


def to_int_strict(value: Column | str) -> Column:
    """Signed 32-bit integer written as plain digits, or NULL."""
    text = _trimmed(value)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(IntegerType()))


def to_bool_strict(value: Column | str) -> Column:
    """``true``/``false`` in any case, or NULL."""
    text = F.lower(_trimmed(value))
    return (F.when(text == F.lit("true"), F.lit(True))
            .when(text == F.lit("false"), F.lit(False)))


def conform_value(value: Column | str, data_type: DataType) -> Column:
    """Apply the typing rule of ``data_type`` to a landed text value."""
    if isinstance(data_type, DateType):
        return to_date_strict(value)
    if isinstance(data_type, IntegerType):
        return to_int_strict(value)
    if isinstance(data_type, BooleanType):
        return to_bool_strict(value)
    if isinstance(data_type, StringType):
        return F.col(value) if isinstance(value, str) else value
    raise ValueError(f"no typing rule for {data_type.simpleString()}")
