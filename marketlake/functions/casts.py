"""Cast exported string columns to types inferred from their names."""

import re

from pyspark.sql import Column

from marketlake.functions.text import parse_boolean
from marketlake.functions.times import parse_instant, parse_wall_time

# (column name pattern, parser) pairs. The first match wins.
PARSERS_BY_NAME = (
    (r"^delisted\Z|record", parse_boolean),
    (r"first_day|last_day", parse_instant),
    (r"update", parse_wall_time),
)


def cast_by_name(name: str, text: Column) -> Column:
    """Cast `text` to the type inferred from the column name, or return it unchanged if no pattern matches."""
    for pattern, parser in PARSERS_BY_NAME:
        if re.search(pattern, name):
            return parser(text)
    return text
