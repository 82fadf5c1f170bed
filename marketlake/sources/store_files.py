"""Readers for the legacy file-per-symbol store, represented as rows of `path`, `modified_at` and `content`."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import with_column_evaluated_once
from marketlake.functions.text import normalize_symbol
from marketlake.sources.real_files import read_folder

# Relative path patterns for each file type. Groups capture values that appear only in the path.
CURRENCY_FILE_PATTERN = r"currency/[^/]+/([^/]+)\.csv"
NEWS_LIST_PATTERN = r"news/[^/]+/([^/]+)\.csv"
INFO_FILE_PATTERN = r"info/(\d{4})/(\d\d)/([^/])/(\3[^/]*)\.json"
SYMBOL_EXPORT_PATTERN = r"registry/symbol_.*\.tsv"
CURRENCY_REGISTRY_PATTERN = r"registry/currencies_.*\.csv"
WATCH_LIST_PATTERN = r"watch/.*"
REGISTRATION_LIST_PATTERN = r"register/.*"


def parquet_file_pattern(*datasets: str) -> str:
    """Build a path regex for the datasets' Parquet files that captures the dataset and the symbol."""
    return rf"({'|'.join(datasets)})/[^/]+/([^/]+)\.parquet"


def scan_store_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under a file system folder as rows of `path`, `modified_at` and `content`."""
    return read_folder(spark, root).drop("dataset")


def filter_files(files_df: DataFrame, pattern: str) -> DataFrame:
    """Keep the files whose full path matches `pattern`. A top-level folder filter is added for predicate pushdown."""
    folders = re.findall(r"\w+", pattern.partition("/")[0])
    in_folder = reduce(
        or_, (F.col("path").startswith(f"{folder}/") for folder in folders)
    )
    return files_df.filter(in_folder & F.col("path").rlike(rf"^{pattern}\z"))


def extract_path_group(pattern: str, group: int = 1) -> Column:
    """Extract a capture group of `pattern` from each file's path."""
    return F.regexp_extract("path", rf"^{pattern}\z", group)


def _split_lines() -> Column:
    return F.split(F.make_valid_utf8(F.col("content").cast("string")), "\n")


def scan_csv(files_df: DataFrame, pattern: str, separator: str = ",") -> DataFrame:
    """Parse unquoted delimited files into one row per non-empty data line, each with its file's `header`.

    Spark's CSV reader would apply one header to all files and would not provide line numbers.
    """
    split_df = with_column_evaluated_once(
        filter_files(files_df, pattern), "lines", _split_lines()
    )
    with_header_df = split_df.withColumn(
        "header", F.split(F.col("lines")[0], separator)
    )
    exploded_df = with_header_df.select(
        "path", "modified_at", "header", F.posexplode("lines").alias("index", "line")
    )
    data_df = exploded_df.filter((F.col("index") > 0) & (F.col("line") != ""))
    lines_df = data_df.withColumn("line_number", F.col("index") + 1).drop("index")
    return with_column_evaluated_once(lines_df, "fields", F.split("line", separator))


def scan_headers(files_df: DataFrame, pattern: str, separator: str = ",") -> DataFrame:
    """Return the `header` of each text file, including files with no data lines."""
    return filter_files(files_df, pattern).select(
        "path", F.split(_split_lines()[0], separator).alias("header")
    )


def field(name: str | Column) -> Column:
    """Look up a field by header name in each `scan_csv` row. The result is null if the file lacks the column."""
    position = F.nullif(F.array_position("header", name), F.lit(0))
    return F.try_element_at("fields", position.cast("int"))


def matches_header_length() -> Column:
    """Check whether a `scan_csv` row has as many fields as its header."""
    return F.size("fields") == F.size("header")


def scan_symbol_list(files_df: DataFrame, pattern: str) -> DataFrame:
    """Read the distinct symbols from hand-edited lists with one per line, normalizing case and whitespace."""
    lines_df = filter_files(files_df, pattern).select(
        F.explode(_split_lines()).alias("line")
    )
    return (
        lines_df.select(normalize_symbol("line").alias("symbol"))
        .filter(F.col("symbol") != "")
        .distinct()
    )


def is_article_line() -> Column:
    """Check whether a news list line has exactly two fields: a position and a non-empty article id."""
    return (F.size("fields") == 2) & (F.get("fields", 1) != "")


def scan_news_lists(files_df: DataFrame) -> DataFrame:
    """Read the (symbol, article id) pairs, including duplicates, with their file's modification time."""
    lines_df = scan_csv(files_df, NEWS_LIST_PATTERN).filter(is_article_line())
    return lines_df.select(
        extract_path_group(NEWS_LIST_PATTERN).alias("symbol"),
        F.get("fields", 1).alias("id"),
        "modified_at",
    )


def scan_info_files(files_df: DataFrame) -> DataFrame:
    """Read the archived company documents by symbol and month. `payload` is null if it is not valid UTF-8."""
    return filter_files(files_df, INFO_FILE_PATTERN).select(
        "path",
        extract_path_group(INFO_FILE_PATTERN, 4).alias("symbol"),
        extract_path_group(INFO_FILE_PATTERN, 1).try_cast("int").alias("year"),
        extract_path_group(INFO_FILE_PATTERN, 2).try_cast("int").alias("month"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("payload"),
    )
