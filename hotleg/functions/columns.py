"""Small helpers for building Column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from hotleg.schema import ARRIVAL, SEQ

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(or_, conditions, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Sum the terms row-wise in a type of at least 64 bits; return 0 if there are none."""
    return reduce(add, terms, lit(0).cast("bigint"))


def all_not_null(*names: str) -> Column:
    """Check that none of the columns is null."""
    return all_of(col(name).isNotNull() for name in names)


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        otherwise
    )


def translate(value: ColumnOrName, table: Mapping[str, object]) -> Column:
    """Map the value through a small static lookup table; return null if no key matches."""
    return first_match((to_column(value) == key, entry) for key, entry in table.items())


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator for ``select`` that explodes each input row into one row per record."""
    return inline(array(*[struct(*alias_columns(record)) for record in records]))


def arrival_order_columns(rows: DataFrame) -> list[str]:
    """Return the columns that sort messages or readings in arrival order."""
    return [ARRIVAL, SEQ] if ARRIVAL in rows.columns else [SEQ]
