"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. Unambiguous formats have a base score high enough to
pass in any context. Ambiguous ones, such as a phone number without a country code, need a
supporting context word.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.llm.corpus import map_texts

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words that suggest a placeholder or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "example sample dummy fake test version release build order invoice isbn serial sku".split()
)

# Country codes grouped by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_WORD_PATTERN = regex.compile(r"\p{L}+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


def _extract_digits(span: str) -> str:
    return "".join(filter(str.isdigit, span))


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn check digit of a payment card number."""
    undoubled_sum = sum(map(int, digits[-1::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the two mod-97 check digits of an IBAN."""
    iban = account.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return int(digits) % 97 == 1


def _is_card(span: str) -> bool:
    digits = _extract_digits(span)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return True


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``pattern`` matches non-overlapping candidate spans from left to right. ``trigger`` is an RE2
    pattern found in every candidate, used to prefilter texts in Arrow. ``cues`` holds
    space-separated context words that raise the ``score`` when they appear near a span.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    cues: str
    confirms: Callable[[str], bool] = bool

    def find(self, text: str) -> Iterator[dict]:
        """Yield the validated spans in ``text`` with their scores."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + CONTEXT_CHARACTERS]
                score = self._weigh(
                    set(_WORD_PATTERN.findall(f"{before} {after}".lower()))
                )
                yield {"kind": self.kind, "start": start, "end": end, "score": score}

    def _weigh(self, context: set[str]) -> float:
        has_positive = not context.isdisjoint(self.cues.split())
        has_negative = not context.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                max(
                    self.score
                    + CONTEXT_BONUS * has_positive
                    - NEGATIVE_CONTEXT_PENALTY * has_negative,
                    0,
                ),
                1,
            ),
            6,
        )


_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell fax call telefon téléphone teléfono"
)
_HOST_CONTEXT_WORDS = "ip ipv host client server address adresse dirección"
_CARD_CONTEXT_WORDS = "card credit debit visa mastercard amex kreditkarte carte tarjeta"

# Printed card number formats: groups of 4-4-4-4 or 4-6-5 digits.
_FORMATTED_CARD_PATTERN = (
    r"[3-6][0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})"
)
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)

# The lookbehinds in the first two patterns do not affect what matches. They keep the search linear
# by preventing retries inside a run of letters or digits that already failed to match at its start.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.8,
        "email mail mailto contact write courriel correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]+\.",
        0.7,
        _HOST_CONTEXT_WORDS,
        _is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9](?:[ -]?[0-9]){11}",
        0.7,
        _CARD_CONTEXT_WORDS,
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        _is_phone,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    # The core patterns greedily consume an adjacent number, such as a card's expiry date, and the
    # match then fails validation. The next two recognizers search inside such digit runs.
    Recognizer(
        "adjoined_card",
        rf"\b(?:(?<=[0-9][ -]){_FORMATTED_CARD_PATTERN}\b|{_FORMATTED_CARD_PATTERN}(?=[ -][0-9]))",
        r"[0-9](?:[ -]?[0-9]){15}",
        0.5,
        _CARD_CONTEXT_WORDS,
        _is_card,
    ),
    Recognizer(
        "adjoined_phone",
        r"\+(?=(?:[ ().-]*+[0-9]){16})[0-9](?:[ ().-]{0,2}[0-9]){9,14}?(?=\.? )",
        r"\+[0-9](?:[ ().-]*[0-9]){15}",
        0.5,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b",
        r"[A-Z]{2}[0-9]{2}",
        0.8,
        "iban account bank konto compte cuenta",
        passes_mod_97,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
        r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        0.6,
        _HOST_CONTEXT_WORDS,
        _is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"[0-9]-[0-9]{2}-[0-9]",
        0.5,
        "ssn social security taxpayer",
        _is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(]|[0-9][ ().-]{1,2})\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}){1,4}+(?!\w)",
        r"[0-9]\)?[ .-][0-9]{2}",
        0.3,
        _PHONE_CONTEXT_WORDS,
        _is_phone,
    ),
)


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[dict]]:
    spans_by_row: list[list[dict]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.trigger)
        )
        for row in candidate_rows.to_pylist():
            spans = recognizer.find(texts[row].as_py())
            spans_by_row[row].extend(
                span for span in spans if span["score"] >= min_score
            )
    return [sorted(spans, key=lambda span: span["start"]) for spans in spans_by_row]


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``personal_data``, the PII spans in each text that score at least ``min_score``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score``.
    Spans are sorted by start offset, then by recognizer order, and spans of different kinds may
    overlap. Null and empty texts get an empty array. Rows are scanned independently without a
    shuffle, so ids are ignored, duplicate rows are kept, and an empty corpus returns no rows.
    """
    spans = map_texts(
        lambda texts: pa.array(
            _find_spans(texts, recognizers, min_score), pa.list_(_SPAN_TYPE)
        ),
        "array<struct<kind: string, start: long, end: long, score: double>>",
    )
    return docs.withColumn("personal_data", spans)


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's tag. Null text stays null, and other edge
    cases are handled as in ``find_personal_data``.
    """

    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, recognizers, min_score)
        return pa.array(
            map(_redact_spans, texts.to_pylist(), spans_by_row), pa.string()
        )

    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), map_texts(redact, "string"))
    )
