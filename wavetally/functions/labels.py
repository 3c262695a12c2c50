"""Expressions for parsing numbers and codes from labels and formatting labels for display."""

from string import ascii_lowercase, ascii_uppercase

from wavetally.functions.sql import Sql, let, literal


def _parse_range_bounds(text: Sql) -> tuple[Sql, Sql]:
    return (
        f"try_cast(substring_index({text}, '-', 1) AS DOUBLE)",
        f"try_cast(substring_index({text}, '-', -1) AS DOUBLE)",
    )


def range_midpoint(label: Sql, default_upper: float = 1_000_000.0) -> Sql:
    """Give the middle of a bracket such as ``12,000-15,999``; null if it is malformed.

    A lone number is a bracket that is open at the top and is closed at ``open_upper``.
    """
    cleaned = f"replace({label}, ',', '')"
    low, high = _parse_range_bounds(cleaned)
    return rf"""CASE WHEN {cleaned} RLIKE r'\A *[0-9]+ *(- *[0-9]+ *)?\z'
        THEN ({low} + if(contains({label}, '-'), {high}, {literal(default_upper)})) / 2 END"""


def duration_midpoint(label: Sql) -> Sql:
    """Parse a label as years: 4.5 for ``3-6 yrs``, 18 for ``18+ yrs``, 0 for words only.

    Labels with decimals or stray hyphens cannot be parsed and return null.
    """
    low, high = _parse_range_bounds("bare")
    years = rf"""CASE WHEN bare = '' THEN 0D
        WHEN bare RLIKE r'\A[0-9]+(-[0-9]+)?\z' THEN ({low} + {high}) / 2 END"""
    return let("bare", f"regexp_replace({label}, '[^0-9.-]+', '')", years)


def extract_currency_code(note: Sql) -> Sql:
    """Extract the first short parenthesized word, e.g. ``EUR`` from ``Paid in: euro (EUR)``."""
    codes = f"filter(split({note}, ' '), word -> startswith(word, '(') AND length(word) < 6)"
    return f"translate(get({codes}, 0), '()', '')"


def extract_question_text(header_text: Sql) -> Sql:
    """Cut the option off a text of the form ``question - Selected Choice - option``."""
    return f"substring_index({header_text}, ' - ', 1)"


def truncate_label(label: Sql, max_length: int = 12, prefix_length: int = 10) -> Sql:
    """Truncate a label that is too long for a chart axis and append an ellipsis."""
    return f"if(length({label}) > {max_length}, left({label}, {prefix_length}) || '...', {label})"


def normalize_label(label: Sql) -> Sql:
    """Lowercase ASCII letters, normalize apostrophes and remove whitespace."""
    source = literal(ascii_uppercase + "’ \t\n\r")
    target = literal(ascii_lowercase + "'")
    return f"translate({label}, {source}, {target})"
