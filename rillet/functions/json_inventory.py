"""Paths and types of all fields in JSON texts."""

from __future__ import annotations

import json
from collections.abc import Iterator


class _Decimal(str):
    """A number written with a fraction or an exponent."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def _kind(value) -> str:
    if value is None:
        return "null"
    return {dict: "object", list: "array", bool: "boolean", int: "integer", _Decimal: "decimal", str: "string"}[type(value)]


def json_fields(text: str | None) -> Iterator[tuple[str, str]]:
    """(path, type) of each value inside a JSON object; nothing for other texts.

    A path joins keys by ``.`` and has ``[]`` for the elements of an array.
    """
    try:
        # digits are not converted: their number has no limit
        found = json.loads(text or "", parse_float=_Decimal, parse_int=lambda digits: 0, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return
    if not isinstance(found, dict):
        return
    values = [("", found)]
    while values:
        path, value = values.pop()
        if path:
            yield path, _kind(value)
        if isinstance(value, dict):
            values += [(f"{path}.{key}" if path else key, inner) for key, inner in value.items()]
        elif isinstance(value, list):
            values += [(f"{path}[]", inner) for inner in value]
