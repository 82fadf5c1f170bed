"""Linear-time JSON parsing in Python, with no limits on nesting depth or on key, string or number length.

Objects are parsed as tuples of key-value pairs to preserve order and duplicate keys. Integers are parsed
as `Decimal`, because Python limits the number of digits it will convert to `int`.
"""

import json
import re
from collections.abc import Callable
from decimal import Decimal

from marketlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Matches a single bracket, everything up to the next bracket outside a string, or an unterminated string.
_JSON_TOKEN_PATTERN = re.compile(
    r'[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++|".*', re.DOTALL
)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _load_json_iteratively(text: str, decode: Callable[[str], object]) -> object:
    """Decode each array and object separately, using `[]` as a placeholder for its nested containers."""

    def decode_container(tokens: list[str], children: list[object]) -> object:
        container, children = decode("".join(tokens)), iter(children)
        if isinstance(container, tuple):
            return tuple(
                (key, next(children) if isinstance(value, list) else value)
                for key, value in container
            )
        return [
            next(children) if isinstance(value, list) else value for value in container
        ]

    stack = [([], [])]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = decode_container(*stack.pop())
            stack[-1][0].append("[]")
            stack[-1][1].append(value)
    if len(stack) > 1 or decode("".join(stack[0][0])) != []:
        raise ValueError("not one JSON value")
    return stack[0][1][0]


def load(text: str, *, allow_non_finite: bool = False) -> object:
    """Parse `text` as exactly one JSON value, raising `ValueError` otherwise."""
    parse_constant = float if allow_non_finite else _reject_constant
    decode = json.JSONDecoder(
        object_pairs_hook=tuple, parse_int=Decimal, parse_constant=parse_constant
    ).decode
    try:
        return decode(text)
    except RecursionError:
        return _load_json_iteratively(text, decode)


def sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()
