"""Validate schemaless JSON payloads and extract values from them.

Payloads are parsed with the JVM's variant parser first. It limits nesting depth and the length of keys,
strings and numbers, so payloads it rejects fall back to a Python parser without those limits. Only
rejected payloads are sent to Python.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketlake.functions.columns import with_column_evaluated_once
from marketlake.functions.numbers import finite_or_null
from marketlake.functions.plain_json import sanitize_surrogates, load
from marketlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_VALUE_TYPE = pa.struct({"text": pa.string(), "number": pa.float64()})


def _extract_variant_value(path: str) -> Column:
    value = F.try_variant_get("_enclosed", f"$[0].{path}", "variant")
    value_type = F.schema_of_variant(value)
    text = F.when(value_type == "STRING", value.cast("string"))
    number = F.when(
        value_type.isin("BIGINT", "DOUBLE") | value_type.startswith("DECIMAL"),
        value.cast("double"),
    )
    return F.when(
        value.isNotNull(), F.struct(text.alias("text"), number.alias("number"))
    ).alias(path)


def _extract_python_value(value: object, path: str) -> dict[str, object] | None:
    for key in path.split("."):
        fields = dict(value) if isinstance(value, tuple) else {}
        if key not in fields:
            return None
        value = fields[key]
    if isinstance(value, str):
        return {"text": sanitize_surrogates(value)}
    return {"number": float(value)} if isinstance(value, Decimal | float) else {}


def _parse_json_in_python(
    payload: Column, paths: Sequence[str], allow_non_finite: bool
) -> Column:
    document_type = pa.struct({"$": pa.bool_(), **dict.fromkeys(paths, _VALUE_TYPE)})

    def parse_payload(raw: bytes) -> dict[str, object] | None:
        try:
            root = load(raw.decode(errors="replace"), allow_non_finite=allow_non_finite)
        except ValueError:
            return None
        return {
            "$": True,
            **{path: _extract_python_value(root, path) for path in paths},
        }

    @F.arrow_udf(from_arrow_type(document_type))
    def parse_payloads_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [parse_payload(raw) if raw else None for raw in payloads.to_pylist()],
            document_type,
        )

    return parse_payloads_udf(payload.cast("binary"))


def with_document(
    df: DataFrame, *paths: str, allow_non_finite: bool = False
) -> DataFrame:
    """Add a `document` struct with the values of `payload` at the given dotted paths.

    `document` is null unless the entire payload is a single JSON value. Spark's parser stops after the
    first value and ignores trailing content, so the payload is wrapped in an array with its checksum as a
    sentinel. The sentinel is parsed as the second element only if there is no trailing content.
    With `allow_non_finite`, bare `NaN` and `Infinity` are also accepted.
    """
    checksum = F.xxhash64("payload")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    is_valid = F.try_variant_get("_enclosed", "$[1]", "bigint") == checksum
    values = F.struct(F.lit(True).alias("$"), *map(_extract_variant_value, paths))
    parsed_df = with_column_evaluated_once(
        with_column_evaluated_once(df, "_enclosed", wrapped),
        "_parsed",
        F.when(is_valid, values),
    )
    fallback = _parse_json_in_python(
        F.when(F.isnull("_parsed"), F.col("payload")), paths, allow_non_finite
    )
    return with_column_evaluated_once(
        parsed_df, "document", F.coalesce("_parsed", fallback)
    ).drop("_enclosed", "_parsed")


def is_object() -> Column:
    """Check whether `document` is a JSON object. Never returns null."""
    return F.col("document").isNotNull() & F.col("payload").rlike(r"^\s*\{")


def is_non_empty_object() -> Column:
    """Check whether `document` is a JSON object with at least one key. Never returns null."""
    return F.col("document").isNotNull() & F.col("payload").rlike(r'^\s*\{\s*"')


def has_key(path: str) -> Column:
    """Check whether an extracted path exists in the document, even if its value is a JSON null."""
    return F.col("document")[path].isNotNull()


def get_string(path: str) -> Column:
    """Return the decoded string at an extracted path, or null if it is missing or not a string."""
    return F.col("document")[path]["text"]


def get_number(path: str) -> Column:
    """Return the number at an extracted path, or null if it is missing or not a finite number."""
    return finite_or_null(F.col("document")[path]["number"])
