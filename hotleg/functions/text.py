"""Locale-independent formatting of fixed-point numbers and lists of names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    split,
    when,
)

from hotleg.functions.columns import ColumnOrName, to_column
from hotleg.functions.numbers import is_finite


def format_fixed(value: ColumnOrName, places: int) -> Column:
    """Format a number with ``places`` decimals; return null if it is not finite.

    Rounds the shortest decimal representation half away from zero, so 15.075 becomes 15.08.
    Zero is formatted without a sign.
    """
    value = to_column(value)
    decimal_str = value.try_cast(f"decimal(38,{places})").cast("string")
    return when(
        is_finite(value), coalesce(decimal_str, format_string(f"%.{places}f", value))
    )


def format_signed(value: ColumnOrName, places: int) -> Column:
    """Format a number like :func:`format_fixed`, but always with a leading sign."""
    return concat(
        when(to_column(value) < 0, "-").otherwise("+"),
        format_fixed(F.abs(value), places),
    )


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and Columns; return null if any Column is null."""
    return concat(*[lit(part) for part in parts])


def join_matching_names(
    cases: Iterable[tuple[str, Column]], separator: str = ","
) -> Column:
    """Join the names whose conditions are true, in order; return an empty string if none match."""
    return concat_ws(separator, *[when(condition, name) for name, condition in cases])


def split_names(names: ColumnOrName, separator: str = ",") -> Column:
    """Split the output of :func:`join_matching_names` into an array."""
    return array_remove(split(names, rf"\Q{separator}\E"), "")
