"""Value expressions: typed reads of text cells, money and ordering keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"


def money(text: Column) -> Column:
    """Decimal text (also in double form such as ``12.5`` or ``1.0E7``) as decimal(16,2)."""
    return text.try_cast(MONEY)


def integer(text: Column) -> Column:
    """Integer text as bigint; anything else (blank, ``2.5``, words) is null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def line_amount(count: Column, price: Column) -> Column:
    """Count times price as decimal(33,4); null if the count is too large to be money."""
    return count.try_cast(MONEY) * price


def integer_or_zero(text: Column) -> Column:
    return F.coalesce(integer(text), F.lit(0).cast("bigint"))


def zero_if_null(value: Column, data_type: str) -> Column:
    return F.coalesce(value, F.lit(0).cast(data_type))


def order_key(*cols: str | Column) -> Column:
    """A struct that orders rows by its fields, for ``max_by``/``min`` over versions."""
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])


def is_blank(text: Column) -> Column:
    """True when text is missing, null or empty."""
    return F.coalesce(text, F.lit("")) == F.lit("")
