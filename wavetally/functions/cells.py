"""Expressions for detecting missing values and packing survey answers."""

from collections.abc import Sequence

from wavetally.functions.sql import Sql, constant_array, let, is_in, string_array

_SEPARATOR: Sql = "chr(31)"


def is_answer(cell: Sql, missing_tokens: Sequence[str]) -> Sql:
    """Return true for an answer, false for a missing-value token and null for null."""
    return f"(NOT {is_in(cell, missing_tokens)})"


def filter_answers(cells: Sql, missing_tokens: Sequence[str]) -> Sql:
    """Remove missing values from an array, preserving order and duplicates."""
    return f"filter({cells}, cell -> {is_answer('cell', missing_tokens)})"


def has_any_answer(cells: Sequence[Sql], missing_tokens: Sequence[str]) -> Sql:
    """Check whether any cell contains an answer. The result is never null.

    Nearly all respondents answer the first question, so checking it separately usually
    short-circuits before the array of remaining cells is built.
    """
    if not cells:
        return "false"
    first = is_answer(cells[0], missing_tokens)
    rest = f"exists({string_array(cells[1:])}, cell -> {is_answer('cell', missing_tokens)})"
    return f"coalesce({first} OR {rest}, false)"


def pack_answers(
    cells: Sequence[Sql], tags: Sequence[int], missing_tokens: Sequence[str]
) -> Sql:
    """Pack a sparse row into a struct of its non-missing ``responses`` and their ``tags``."""
    all_indices = constant_array(range(len(cells)), "int")
    answered_indices = f"filter({all_indices}, at -> {is_answer('get(all_cells, at)', missing_tokens)})"
    all_tags = constant_array(tags, "tinyint" if max(tags, default=0) < 128 else "int")
    packed = f"""named_struct(
        'tags', transform(answered, at -> get({all_tags}, at)),
        'responses', transform(answered, at -> get(all_cells, at)))"""
    return let(
        "all_cells", string_array(cells), let("answered", answered_indices, packed)
    )


def join_answers(answers: Sql) -> Sql:
    """Serialize answers as a delimited string, which compresses far better in a shuffle.

    Arrays that would not round-trip through ``split_answers`` are kept as arrays.
    """
    can_round_trip = f"""size(listed) > 0 AND is_valid_utf8(joined)
        AND NOT contains(array_join(listed, ''), {_SEPARATOR})"""
    serialized = f"""if({can_round_trip},
        named_struct('text', joined, 'list', NULL), named_struct('text', NULL, 'list', listed))"""
    return let(
        "listed",
        answers,
        let("joined", f"array_join(listed, {_SEPARATOR})", serialized),
    )


def split_answers(serialized: Sql) -> Sql:
    """Deserialize the output of ``join_answers`` into an array."""
    return f"coalesce({serialized}.list, split({serialized}.text, {_SEPARATOR}))"


def row_fingerprint(cells: Sequence[Sql], missing_tokens: Sequence[str]) -> Sql:
    """Hash a row with SHA-256, treating all missing values as equal."""
    return f"unhex(sha2(to_json({pack_answers(cells, range(len(cells)), missing_tokens)}), 256))"
