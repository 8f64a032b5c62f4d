"""PII detection and redaction using regex patterns, validators and context-based confidence scores.

Each text is processed by a single expression of built-in functions, so there is no shuffle. Patterns are
possessive and anchored to the start of a character run, and substrings are sliced by byte offset, so runtime stays
nearly linear even for very long texts with many candidate matches.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from tramline.llm.arrays import let, prefix_scan

DEFAULT_SCORE_THRESHOLD = 0.5

_CONTEXT_BYTES_BEFORE = 48
_CONTEXT_BYTES_AFTER = 24
_SUPPORT, _DOUBT = 0.35, 0.25


def passes_luhn(number: Column) -> Column:
    # Lookup table of the digit sum of 2 * d, for d from 0 to 9.
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = regexp_extract_all(reverse(number), lit("[0-9]"), 0).cast("array<int>")
    weighted_digits = transform(
        digits, lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Validate an IBAN's ISO 7064 MOD 97-10 checksum, mapping letters to the values 10 to 35."""
    rotated = regexp_replace(account, "^(.{4})(.*)", "$2$1")
    characters = regexp_extract_all(rotated, lit("[0-9A-Z]"), 0)
    values = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97,
        )
        == 1
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: regexp_count(match, lit("[0-9]")).between(
        min_digits, max_digits
    )


def _is_card(match: Column) -> Column:
    return _make_digit_count_validator(13, 19)(match) & passes_luhn(match)


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _looks_like_secret(match: Column) -> Column:
    return (
        match.rlike("[0-9]")
        & match.rlike("[A-Za-z]")
        & (size(array_distinct(split(match, ""))) >= 10)
    )


@dataclass(frozen=True)
class Recognizer:
    kind: str
    pattern: str
    validator: Callable[[Column], Column]
    # Base score of a validated match. At the default threshold, a score of at least 0.75 passes in any context,
    # and one below 0.5 requires a supporting context word.
    score: float
    # Context words that raise or lower the score, as regex alternations.
    supported_by: str
    doubted_by: str
    # Cheap prefilter regex that every match contains. It lets most texts skip the full pattern.
    marker: str = "[0-9]"


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{codes})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)
_PHONE_CONTEXT_WORDS = "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.9,
        "e-?mail|contact|kontakt|courriel|correo",
        "example|sample|placeholder",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        0.75,
        "ip|address|adresse|host|server|client",
        "version|release|build|section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _is_card,
        0.8,
        "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
        "order|tracking|serial|isbn|imei",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(9, 15),
        0.75,
        _PHONE_CONTEXT_WORDS,
        "total|sum|balance",
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN}|[A-Z]{{2}}[0-9]{{2}}[0-9A-Z]{{11,30}})\b",
        passes_mod97,
        0.7,
        "iban|account|bank|transfer|konto|compte|cuenta",
        "sample|tracking|serial",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.35,
        "ssn|social security|taxpayer",
        "order|part|serial|invoice",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(\d])(?<![\w+.-])(?<![\d)] )(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}+(?:[ .-]\d{2,8}+)*+(?!\w)",
        _make_digit_count_validator(7, 12),
        0.25,
        _PHONE_CONTEXT_WORDS,
        "order|invoice|isbn|date",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        _looks_like_secret,
        0.3,
        "token|secret|password|passwd|key|apikey|bearer|credentials?",
        "commit|checksum|digest",
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text that score at least ``threshold``.

    Each span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive), the equivalent
    UTF-8 byte offsets, and ``score``. Spans are ordered by recognizer, then by start. Spans of the same kind are
    leftmost, non-overlapping matches; spans of different kinds may overlap. A match that fails validation is not
    retried with a shorter substring. Null or empty text has no spans. Rows are processed independently, so null
    ids and duplicate rows are preserved.
    """
    return docs.select(
        "doc_id", _find_spans(col("text"), recognizers, threshold).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and labelled with the first span's kind.
    Null text stays null. If an ``n_chars`` column exists, it is updated to the length of the redacted text.
    """
    text = col("text")
    byte_spans = transform(
        _find_spans(text, recognizers, threshold),
        lambda span: struct(
            span.start_byte.alias("start"),
            span.end_byte.alias("end"),
            span.kind.alias("kind"),
        ),
    )
    redacted = let(
        sort_array(byte_spans),
        lambda spans: when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text),
    )
    result = docs.withColumn("text", redacted)
    return (
        result.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else result
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> Column:
    markers = sorted({recognizer.marker for recognizer in recognizers})

    def find_candidates(has_marker: Column) -> Column:
        return array(
            *(
                when(
                    has_marker[markers.index(recognizer.marker)]
                    & text.rlike(recognizer.pattern),
                    _score_matches(text, recognizer),
                )
                for recognizer in recognizers
            )
        )

    spans_by_kind = F.filter(
        let(array(*map(text.rlike, markers)), find_candidates),
        lambda spans: spans.isNotNull(),
    )
    return F.filter(flatten(spans_by_kind), lambda span: span.score >= threshold)


def _score_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for each regex match, with a null score if the match fails validation.

    Spark cannot list match offsets, so they are derived from the cumulative lengths of the matches and the gaps.
    """

    def compute_end_offsets(
        parts: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        return prefix_scan(
            transform(
                parts.matches,
                lambda match, i: length_fn(parts.gaps[i]) + length_fn(match),
            ),
            operator.add,
        )

    def build_span(
        text_bytes: Column, match: Column, end: Column, end_byte: Column
    ) -> Column:
        start_byte = end_byte - octet_length(match)
        return struct(
            lit(recognizer.kind).alias("kind"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            start_byte.alias("start_byte"),
            end_byte.alias("end_byte"),
            when(
                recognizer.validator(match),
                _score_span(text_bytes, start_byte, end_byte, recognizer),
            ).alias("score"),
        )

    def build_spans(parts: Column) -> Column:
        return let(
            struct(
                compute_end_offsets(parts, F.length).alias("chars"),
                compute_end_offsets(parts, octet_length).alias("bytes"),
            ),
            lambda ends: transform(
                parts.matches,
                lambda match, i: build_span(
                    parts.data, match, ends.chars[i], ends.bytes[i]
                ),
            ),
        )

    parts = struct(
        regexp_extract_all(text, lit(recognizer.pattern), 0).alias("matches"),
        split(text, recognizer.pattern).alias("gaps"),
        text.cast("binary").alias("data"),
    )
    return let(parts, build_spans)


def _score_span(
    text_bytes: Column, start: Column, end: Column, recognizer: Recognizer
) -> Column:
    left_context = _decode_byte_range(
        text_bytes, greatest(start - _CONTEXT_BYTES_BEFORE, lit(0)), start
    )
    context = concat_ws(
        " ",
        left_context,
        _decode_byte_range(text_bytes, end, end + _CONTEXT_BYTES_AFTER),
    )

    def context_contains(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    score = (
        recognizer.score
        + _SUPPORT * context_contains(recognizer.supported_by)
        - _DOUBT * context_contains(recognizer.doubted_by)
    )
    return F.round(least(score, lit(1.0)), 2)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(state: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(state.covered, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end,
                concat(
                    _decode_byte_range(state.data, prev_end, span.start), placeholder
                ),
            )

        suffix = _decode_byte_range(
            state.data, element_at(state.covered, -1), F.length(state.data)
        )
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    return let(
        struct(
            text.cast("binary").alias("data"),
            prefix_scan(spans.end, greatest).alias("covered"),
        ),
        build_redacted_text,
    )


def _decode_byte_range(text_bytes: Column, start: Column, end: Column) -> Column:
    return substring(text_bytes, start + 1, end - start).cast("string")
