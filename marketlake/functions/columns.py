"""Small helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def is_in_strings(name: str, values: Iterable[str]) -> Column:
    """Build an `isin` predicate for thousands of strings using one JVM call instead of one per value."""
    literals = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for value in sorted(values)
    )
    return F.expr(f"{name} IN ({', '.join(literals) or 'NULL'})")


def any_not_null(cols: Iterable[ColumnOrName]) -> Column:
    """Check whether at least one of the columns is non-null."""
    return reduce(or_, (as_column(col).isNotNull() for col in cols))


def all_not_null(cols: Iterable[ColumnOrName]) -> Column:
    """Check whether all of the columns are non-null."""
    return reduce(and_, (as_column(col).isNotNull() for col in cols))


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast strings that fully match `pattern`, returning null otherwise. Spark's own casts are far more lenient."""
    text = as_column(text)
    return F.when(text.rlike(rf"^(?:{pattern})\z"), text.try_cast(data_type))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    With a plain `withColumn`, Catalyst inlines the expression into every filter on that column.
    Wrapping it in a generator (`explode`) acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def make_unique_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make data-derived column names unique, ignoring case as Spark does.

    Empty or already used names get a numeric suffix: `Cash`, `cash` become `Cash`, `cash_2`.
    """
    seen = {"", *(name.lower() for name in taken)}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
