"""Flatten JSON articles with arbitrary keys and nesting depth.

This uses Python Arrow UDFs because the last value must win when flattened paths collide, and
Spark's variant type does not preserve key order.
"""

from collections.abc import Collection, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.plain_json import sanitize_surrogates, load
from marketlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Display-only paths, which are dropped along with their nested fields.
PRUNED_PATHS = frozenset(
    {
        "isHosted",
        "bypassModal",
        "storyline",
        "metadata_editorsPick",
        "thumbnail_originalWidth",
        "thumbnail_originalHeight",
        "thumbnail_resolutions_0_width",
        "thumbnail_resolutions_0_height",
        "thumbnail_resolutions_0_tag",
    }
)

_TYPE_NAMES = {str: "string", bool: "boolean", Decimal: "number", float: "number"}

Leaf = str | bool | Decimal | float


def _iter_leaves(
    payload: str, pruned_paths: Collection[str] = ()
) -> Iterator[tuple[str, Leaf]]:
    """Yield the path and value of each leaf in the payload's `content`, in reverse document order."""
    stack = list(dict(load(payload))["content"])
    while stack:
        path, value = stack.pop()
        if value is None or value == "" or path in pruned_paths:
            continue
        if isinstance(value, tuple):
            stack.extend((f"{path}_{key}", child) for key, child in value)
        elif isinstance(value, list):
            stack.extend((f"{path}_0", child) for child in value[:1])
        else:
            yield sanitize_surrogates(path), value


def _as_text(value: Leaf) -> str:
    if isinstance(value, str):
        return sanitize_surrogates(value)
    if isinstance(value, float):
        return format(Decimal(repr(value)).normalize(), "f")
    return str(value).lower() if isinstance(value, bool) else str(value or 0)


def _flatten_batch(payloads: pa.Array) -> pa.Array:
    articles = [
        {
            path: _as_text(value)
            for path, value in reversed(list(_iter_leaves(payload, PRUNED_PATHS)))
        }
        for payload in payloads.to_pylist()
    ]
    return pa.array(articles, pa.map_(pa.string(), pa.string()))


def _describe_batch(payloads: pa.Array) -> pa.Array:
    fields = [
        [(path, _TYPE_NAMES[type(value)]) for path, value in _iter_leaves(payload)]
        for payload in payloads.to_pylist()
    ]
    return pa.array(
        fields, pa.list_(pa.struct({"field": pa.string(), "value_type": pa.string()}))
    )


def flatten_news(payload_column: str) -> Column:
    """Flatten an article's `content` into a map of path to string value. The payload must be a valid article.

    Keys are joined with `_` and only the first element of each array is kept. Nulls, empty strings,
    empty containers and `PRUNED_PATHS` are omitted.
    """
    return F.arrow_udf(_flatten_batch, "map<string, string>")(payload_column)


def extract_typed_paths(payload_column: str) -> Column:
    """Return every flattened path of an article with its JSON type, including pruned and colliding paths."""
    return F.arrow_udf(
        _describe_batch, "array<struct<field: string, value_type: string>>"
    )(payload_column)
