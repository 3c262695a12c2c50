"""Helpers for building Spark SQL expression strings.

A survey wave has hundreds of columns. Building expressions as strings takes one JVM call per
expression, whereas the ``Column`` API takes several per column and operator.
All identifiers and values that come from data must be escaped through this module.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

Sql = str
Scalar = str | int | float

NULL_TEXT: Sql = "CAST(NULL AS STRING)"

# Escape the dollar sign so that Spark's ${variable} substitution does not alter labels.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> Sql:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> Sql:
    """Format a value as a SQL literal. Floats become doubles, never decimals."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(value)


def constant(value: list | dict, data_type: str) -> Sql:
    """Build an array or map of any size as one expression node that Spark constant-folds."""
    return f"from_json({literal(json.dumps(value, ensure_ascii=False))}, '{data_type}')"


def constant_array(
    values: Iterable[Scalar | None], element_type: str = "string"
) -> Sql:
    """Build an array of constants."""
    return constant(list(values), f"array<{element_type}>")


def string_array(items: Sequence[Sql]) -> Sql:
    """Build an array of string expressions, preserving the element type when it is empty."""
    return f"array({', '.join(items)})" if items else "CAST(array() AS ARRAY<STRING>)"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Implemented as a fold over an empty array. Spark skips codegen for it, which also avoids
    compiling a line per column when ``value`` references hundreds of columns.
    """
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def is_in(value: Sql, choices: Iterable[Scalar]) -> Sql:
    """Check whether a value is one of the choices, propagating nulls."""
    in_list = ", ".join(map(literal, choices))
    return (
        f"({value} IN ({in_list}))" if in_list else f"if({value} IS NULL, NULL, false)"
    )


def switch(key: Sql, branches: Mapping[Scalar, Sql], default: Sql = "NULL") -> Sql:
    """Build a ``CASE`` expression that selects a branch by the value of ``key``."""
    cases = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in branches.items()
    )
    return f"CASE {key} {cases} ELSE {default} END" if branches else default


def map_lookup(
    key: Sql, mapping: Mapping[str, Scalar | None], value_type: str = "string"
) -> Sql:
    """Look up a string key in a small constant map, returning null if it is missing."""
    return f"try_element_at({constant(dict(mapping), f'map<string, {value_type}>')}, {key})"


def replace_values(value: Sql, replacements: Mapping[str, str]) -> Sql:
    """Replace exact matches in a single pass, leaving unmapped values unchanged."""
    return (
        f"coalesce({map_lookup(value, replacements)}, {value})"
        if replacements
        else value
    )


def bisect(value: Sql, sorted_values: Sequence[Scalar], element_type: str) -> Sql:
    """Count the constants at or below ``value`` by binary search over an ascending sequence."""
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    probe = f"get({constant_array(sorted_values, element_type)}, passed + step - 1)"
    return (
        f"aggregate({constant_array(steps, 'int')}, 0, "
        f"(passed, step) -> if({probe} <= {value}, passed + step, passed))"
    )


def over(partition_by: Sequence[Sql], order_by: Sql = "") -> Sql:
    """Build the ``OVER`` clause of a window function."""
    partition = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return (
        f"OVER ({partition} ORDER BY {order_by})" if order_by else f"OVER ({partition})"
    )
