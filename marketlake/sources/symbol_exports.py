"""Readers for tab-separated symbol table exports, which store the refresh state in wide format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.casts import cast_by_name
from marketlake.functions.columns import (
    make_unique_column_names,
    with_column_evaluated_once,
)
from marketlake.functions.numbers import parse_integer
from marketlake.functions.times import from_local_time, parse_wall_time
from marketlake.operators.joins import skew_join
from marketlake.session import checkpoint
from marketlake.sources.store_files import (
    SYMBOL_EXPORT_PATTERN,
    field,
    matches_header_length,
    scan_csv,
    scan_headers,
)

# Only this string is parsed as null, so the ticker `NA` is preserved.
NULL_MARKER = r"\N"

# Fields written in the exporting host's local time.
_HOST_TIME_FIELDS = ("last_update", "next_update", "last_check", "next_check")

# A dataset's state is stored in the `<dataset>_<field>` columns. Despite its name, `frequency` is a row count.
STATE_FIELDS = ("record", "first_day", "last_day", "frequency", *_HOST_TIME_FIELDS)


def _nullable_field(name: str | Column) -> Column:
    return F.nullif(field(name), F.lit(NULL_MARKER))


def _validate_lines(lines: DataFrame, extra_reason: Column | None = None) -> DataFrame:
    """Add `symbol`, and set `reason` on lines that are malformed, have an `extra_reason`, or share a symbol."""
    symbol = _nullable_field("symbol")
    reason = (
        F.when(~matches_header_length(), "wrong field count")
        .when(F.coalesce(symbol, F.lit("")) == "", "no symbol")
        .otherwise(extra_reason)
    )
    lines = checkpoint(
        lines.withColumns({"symbol": symbol, "reason": reason}).drop("header", "fields")
    )
    symbol_counts = lines.filter(F.col("reason").isNull()).groupBy("symbol").count()
    duplicate_reason = F.when(F.col("count").isNotNull(), "repeated symbol")
    flagged = skew_join(
        lines, symbol_counts.filter(F.col("count") > 1), ["symbol"], "left"
    )
    return flagged.withColumn("reason", F.coalesce("reason", duplicate_reason)).drop(
        "count"
    )


def list_exported_columns(files: DataFrame) -> list[str]:
    """Return the distinct column names from all headers that contain `symbol`, ordered by position."""
    column_rows = (
        scan_headers(files, SYMBOL_EXPORT_PATTERN, "\t")
        .filter(F.array_contains("header", "symbol"))
        .select(F.posexplode("header").alias("position", "name"))
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "name")
        .collect()
    )
    return [row.name for row in column_rows]


def scan_symbol_lines(files: DataFrame, column_names: list[str]) -> DataFrame:
    """Read all exported lines, casting the given columns into a `typed` struct. Rejected lines have a `reason`."""
    raw_values = {
        name: F.col("texts")[position] for position, name in enumerate(column_names)
    }
    aliases = dict(
        zip(column_names, make_unique_column_names(column_names), strict=True)
    )
    typed = F.struct(
        *(
            cast_by_name(name, raw_value).alias(aliases[name])
            for name, raw_value in raw_values.items()
        )
    )
    cast_errors = [
        F.when(
            raw_value.isNotNull() & F.col("typed")[aliases[name]].isNull(),
            f"unreadable {name}",
        )
        for name, raw_value in raw_values.items()
    ]
    lines = with_column_evaluated_once(
        scan_csv(files, SYMBOL_EXPORT_PATTERN, "\t"),
        "texts",
        F.transform(F.lit(column_names), _nullable_field),
    )
    return _validate_lines(
        with_column_evaluated_once(lines, "typed", typed), F.coalesce(*cast_errors)
    ).drop("texts")


def scan_state_lines(files: DataFrame) -> DataFrame:
    """Read all exported lines, adding a `states` array with one struct of raw strings per `<dataset>_record` column.

    Rejected lines have a `reason`.
    """

    def build_state_struct(record_header: Column) -> Column:
        dataset = F.left(record_header, F.length(record_header) - len("_record"))
        raw_values = [
            _nullable_field(F.concat(dataset, F.lit(f"_{name}"))).alias(name)
            for name in STATE_FIELDS
        ]
        return F.struct(dataset.alias("dataset"), *raw_values)

    record_headers = F.filter(
        F.array_distinct("header"), lambda name: name.endswith("_record")
    )
    lines = scan_csv(files, SYMBOL_EXPORT_PATTERN, "\t")
    delisted = cast_by_name("delisted", _nullable_field("delisted"))
    return _validate_lines(
        lines.withColumns(
            {
                "delisted": delisted,
                "states": F.transform(record_headers, build_state_struct),
            }
        )
    )


def unpivot_state(lines: DataFrame, host_timezone: str) -> DataFrame:
    """Unpivot `scan_state_lines` output to one typed row per line and dataset. Unparseable values become null.

    Update and check times were written without a UTC offset and are interpreted in `host_timezone`.
    """
    typed_columns = {name: cast_by_name(name, F.col(name)) for name in STATE_FIELDS}
    typed_columns |= {
        name: from_local_time(parse_wall_time(name), F.lit(host_timezone))
        for name in _HOST_TIME_FIELDS
    }
    typed_columns["frequency"] = parse_integer("frequency")
    unpivoted = lines.select("symbol", "delisted", F.inline("states"))
    return unpivoted.withColumns(typed_columns).withColumnRenamed(
        "frequency", "minute_rows"
    )
