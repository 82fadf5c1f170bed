"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.landing import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "label lot score findings spans leaks toxic grade identity fingerprint leader leading row document size pool "
    "words part offset ids start n_tokens count weight pieces length group digest position key tile leaf proof"
).split()


def generate_text(
    seed: object, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "Two words"),
    (6, "Ünïcödé İ ſ K 漢字 🙂 no break \x00 nul"),
    (7, generate_text("repeated", 30)),
    (7, generate_text("repeated", 30)),
    (7, generate_text("same id", 30)),
    (None, generate_text("no id", 30)),
    (-8, generate_text("long", 120_000)),
    (2**62, "x" * 5_000),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, full_rows).repartition(3)


def labels(
    spark: SparkSession, rows: list[tuple], label_type: str = "int"
) -> DataFrame:
    """Create a labels DataFrame from (doc_id, label) tuples."""
    return make_df(spark, f"doc_id long, label {label_type}", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns that collide with the operators' internal columns, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort tuples with nulls last, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
