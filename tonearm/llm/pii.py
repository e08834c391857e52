"""PII detection using regex matching, checksum validation and context-word scoring."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    least,
    lit,
    rlike,
    size,
    transform,
    when,
)

from tonearm.llm import checksums
from tonearm.llm.documents import text_or_empty
from tonearm.llm.expressions import literal_struct_array, let, make_struct
from tonearm.llm.spans import Excerpt, mask_spans, find_regex_spans, with_excerpts

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.2
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    A match of the Java regex `pattern` that passes `confirm` gets the base `score`. A nearby
    `supporting` word adds `SUPPORT`, and a nearby `doubting` word subtracts `DOUBT`. Every match
    must contain a character from the class `needs`, a prefilter that lets most texts skip the regex.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    needs: str = "0-9"


# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "kreditkarte",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_ORDER_CONTEXT_WORDS = ("order", "invoice", "tracking", "serial", "isbn", "sku")

# The lookbehinds and possessive quantifiers in the first three patterns do not affect the matches.
# They keep matching time linear and stack depth constant on long runs of letters or digits.
# These four base scores are high enough that context words cannot lower them below `MIN_SCORE`.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting=("email", "contact", "kontakt", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        checksums.has_byte_parts,
        ("ip", "address", "host", "server", "client"),
        ("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        partial(checksums.passes_luhn, fewest=16, most=19),
        _CARD_CONTEXT_WORDS,
        _ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        partial(checksums.has_digits, fewest=8, most=15),
        _PHONE_CONTEXT_WORDS,
        _ORDER_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        0.9,
        checksums.passes_mod97,
        ("iban", "account", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "short_card",
        r"[3-6](?<![0-9+].)(?<![0-9][\x20.-].)(?:[\x20-]?[0-9]){12,}+",
        0.35,
        partial(checksums.passes_luhn, fewest=13, most=15),
        _CARD_CONTEXT_WORDS,
        _ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+-])(?<![0-9][\x20.])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.5,
        supporting=("ssn", "social security"),
        doubting=_ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing_number",
        r"(?<![0-9])[0-3][0-9]{8}(?![0-9])",
        0.2,
        checksums.passes_routing_check,
        ("routing", "aba"),
    ),
    Recognizer(
        "imei",
        r"(?<![0-9])[0-9]{15}(?![0-9])",
        0.2,
        partial(checksums.passes_luhn, fewest=15, most=15),
        ("imei",),
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans` (`kind`, `start`, `end`, `score`) for all matches scoring at least `min_score`.

    Spans follow the order of `recognizers`, then start offset; different kinds may overlap. Runs in
    a single scan with no shuffle, in roughly linear time in the text length. Rows are processed
    independently regardless of id, and a null or empty text has no spans. Other columns pass
    through. Empty input returns no rows.
    """
    return docs.withColumn(
        "spans", _detect_spans(text_or_empty(), recognizers, min_score)
    )


def mask_pii(
    docs: DataFrame,
    placeholder: str = "[PERSONAL]",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans `find_pii` detects in `text` with `placeholder`. Null text stays null."""
    spans = _detect_spans(text_or_empty(), recognizers, min_score)
    return docs.withColumn(
        "text", let(spans, lambda s: mask_spans(col("text"), s, placeholder))
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    def apply_recognizer(config: Column) -> Column:
        def is_valid(span: Column) -> Column:
            checks = [
                when(config["order"] == index, recognizer.confirm(span["value"]))
                for index, recognizer in enumerate(recognizers)
                if recognizer.confirm
            ]
            return coalesce(*checks, lit(True))

        candidates = find_regex_spans(text, config["pattern"], lit(0))
        return let(
            F.filter(candidates, is_valid),
            lambda spans: _score_spans(text, spans, config),
        )

    required_chars = "".join(
        dict.fromkeys(recognizer.needs for recognizer in recognizers)
    )
    spans = flatten(transform(_recognizers_to_array(recognizers), apply_recognizer))
    accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
    return when(text.rlike(f"[{required_chars}]"), accepted_spans).otherwise(array())


def _recognizers_to_array(recognizers: Sequence[Recognizer]) -> Column:
    def build_context_regex(words: Sequence[str]) -> str | None:
        return rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b" if words else None

    rows = [
        {
            "order": index,
            "kind": recognizer.kind,
            "pattern": recognizer.pattern,
            "score": recognizer.score,
            "support": build_context_regex(recognizer.supporting),
            "doubt": build_context_regex(recognizer.doubting),
        }
        for index, recognizer in enumerate(recognizers)
    ]
    string_fields = "kind: string, pattern: string, support: string, doubt: string"
    return literal_struct_array(rows, f"order: int, score: double, {string_fields}")


def _score_spans(text: Column, spans: Column, recognizer: Column) -> Column:
    def compute_score(context: Column) -> Column:
        boost = when(rlike(context, recognizer["support"]), SUPPORT).otherwise(0.0)
        penalty = when(rlike(context, recognizer["doubt"]), DOUBT).otherwise(0.0)
        return F.round(least(recognizer["score"] + boost - penalty, lit(1.0)), 4)

    def score_span(span: Column, excerpt: Excerpt) -> Column:
        start, end = span["start"], span["end"]
        left_context = excerpt(greatest(start - CONTEXT_BEFORE, lit(0)), start)
        context = concat_ws(" ", left_context, excerpt(end, end + CONTEXT_AFTER))
        return make_struct(
            kind=recognizer["kind"],
            start=start,
            end=end,
            score=let(context, compute_score),
        )

    scored = with_excerpts(
        text, lambda excerpt: transform(spans, lambda s: score_span(s, excerpt))
    )
    return when(size(spans) > 0, scored).otherwise(array())
