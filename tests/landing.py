"""Helpers for building small test data directories. All rows and payloads in the tests are synthetic."""

import io
import json
import os
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.datasets import STATEMENT_DATASETS
from marketlake.sources import tables
from marketlake.sources.lake import Lake
from marketlake.sources.tables import Table

LANDED_TABLES = [
    table
    for table in vars(tables).values()
    if isinstance(table, Table) and table.landed
]
MERGE_ADDED_COLUMNS = {
    tables.DAILY_BARS: ["batch_id", "seq"],
    tables.MINUTE_BARS: ["batch_id"],
}

NAN, INFINITY = float("nan"), float("inf")
ALL_COLUMNS = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


FETCHED_AT = utc("2024-03-15 20:00")


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    assert all(set(row) <= set(arrow_schema.names) for row in rows)
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of tuples."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(columns, row, strict=True)) for row in rows]),
        schema,
    )


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last and timestamps in UTC."""
    table = rows.select(*columns or "*").toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def make_fetch(
    batch_id: int, symbol: str, rows: list[dict], **common_fields: object
) -> list[dict]:
    """Build the rows of one fetch, adding batch metadata and sequence numbers."""
    base_row = {
        "batch_id": batch_id,
        "symbol": symbol,
        "fetched_at": FETCHED_AT,
        **common_fields,
    }
    return [{**base_row, "seq": seq, **row} for seq, row in enumerate(rows)]


def daily_fetch(
    batch_id: int,
    symbol: str,
    closes: dict[str, float | None],
    dataset: str = "history",
) -> list[dict]:
    """Build a fetch of daily bars from closing prices keyed by date, followed by an incomplete bar."""
    closes_by_day = {**closes, "2024-03-15": -1.0}
    bars = [
        {"bar_time": f"{day} 00:00:00-05:00", "close": close}
        for day, close in closes_by_day.items()
    ]
    return make_fetch(batch_id, symbol, bars, dataset=dataset)


def make_article(article_id: str, **content: object) -> dict:
    """Build the JSON payload field of a news feed row."""
    return {"payload": json.dumps({"content": {"id": article_id, **content}})}


def make_stored_file(
    path: str, content: str | bytes, modified_at: str = "2024-03-01"
) -> dict:
    """Build a row of the per-symbol file store."""
    data = content.encode() if isinstance(content, str) else content
    return {"path": path, "modified_at": utc(modified_at), "content": data}


def to_parquet_bytes(**columns: object) -> bytes:
    """Serialize the given columns to Parquet bytes."""
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def scramble(path: Path) -> None:
    """Corrupt a file but preserve its size and mtime, so the corruption is only detected on read."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class Landing:
    """A data directory in which every landing table starts empty, with a sibling lake directory."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.data_dir = str(root / "data")
        self.lake_dir = str(root / "lake")
        self._numbers = count()
        for table in LANDED_TABLES:
            self.add(table, [])

    def add(self, table: Table, *batches: list[dict]) -> None:
        """Append the batches to a landing table as one Parquet part file."""
        table_dir = Path(self.data_dir, f"{table.name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        rows = [row for batch in batches for row in batch]
        arrow_table = _to_arrow_table(table.schema, rows).drop_columns(
            MERGE_ADDED_COLUMNS.get(table, [])
        )
        pq.write_table(
            arrow_table, table_dir / f"part-{next(self._numbers):05d}.parquet"
        )

    def run(self, job, **options: object) -> DataFrame:
        """Run a job against the data and lake directories."""
        return job(self.spark, self.data_dir, self.lake_dir, **options)

    def lake(self) -> Lake:
        """Return a new `Lake` instance that sees the current state on disk."""
        return Lake(self.spark, self.data_dir, self.lake_dir)

    def stored(self, table: Table, *columns: str) -> list[tuple]:
        """Read a table and return its rows as sorted tuples (see `values`)."""
        return values(self.lake().read(table), *columns)

    def files(self, table: Table) -> list[Path]:
        """Return the sorted paths of a table's data files."""
        return sorted(
            Path(uri.removeprefix("file://"))
            for uri in self.lake().read(table).inputFiles()
        )


def land_every_dataset(landing: Landing, month: int) -> None:
    """Write one row per dataset for symbol A, dated in the given month of 2024 and using the month as its value."""
    day = f"2024-{month:02d}-10"
    value = float(month)
    batch_ids = count(100 * month)

    def make_batch(row: dict, **common_fields: object) -> list[dict]:
        return make_fetch(
            next(batch_ids),
            "A",
            [row],
            fetched_at=utc(f"2024-{month:02d}-20"),
            **common_fields,
        )

    cell = {"row_label": "Cash", "col_label": day, "value": value}
    statements = [
        *((name, "quarterly") for name in STATEMENT_DATASETS),
        ("balance_sheet", "annual"),
    ]
    profile = {
        "batch_id": next(batch_ids),
        "symbol": "A",
        "fetched_at": utc(day),
        "payload": '{"sector": "Energy"}',
    }
    landing.add(
        tables.BAR_FEED,
        daily_fetch(next(batch_ids), "A", {day: value}),
        daily_fetch(next(batch_ids), "MYR=X", {day: value}, "currency"),
        make_batch(
            {"bar_time": f"{day} 10:00:00+00:00", "close": value},
            dataset="minute_history",
        ),
    )
    landing.add(
        tables.STATEMENT_FEED,
        *(
            make_batch(cell, statement=name, frequency=freq)
            for name, freq in statements
        ),
    )
    landing.add(tables.RATING_FEED, make_batch({"period": "0m", "buy": month}))
    landing.add(tables.INFO_FEED, [profile])
    landing.add(tables.NEWS_FEED, make_batch(make_article(f"n{month}")))
