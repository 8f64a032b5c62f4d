"""Test PII detection against reference regexes. Addresses, numbers and secrets are synthetic or published examples."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.samples import (
    SCHEMA,
    document,
    documents,
    edge_case_rows,
    plain,
    get_executed_plan,
)
from tramline.llm.pii import detect_pii, redact_pii
from tramline.llm.queries import personal_data

CARD = "4111 1111 1111 1111"
SECRET = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark, tmp_path):
    fragments = [
        *[
            CARD,
            "4111-1111-1111-1111",
            "378282246310005",
            "a@b.c",
            "x_y@e-f.org",
            "10.0.0.1",
            "0000000000001.2.3.4",
        ],
        *[
            "+1 (555) 010-9999",
            "+49",
            "256",
            "99999999999",
            "7",
            "0",
            "version ",
            "example ",
        ],
        *"@._-+ ()\né😀a",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    rows = [document(doc_id, text) for doc_id, text in enumerate(texts)]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "documents.parquet")

    actual = sorted(personal_data(spark, str(tmp_path)).collect())
    for row, text in zip(actual, texts, strict=True):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        expected_spans = ",".join(span for spans in spans_by_kind for span in spans)
        assert row[1:6] == (
            *map(len, spans_by_kind),
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        ), text
        assert row.spans.startswith(expected_spans)
    assert all(sum(row[i] for row in actual) > 100 for i in range(1, 5))


def test_redaction_applies_validators_and_context_keywords(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 NOW": "pay [IBAN] NOW",
        "é GB82WEST12345698765432.": "é [IBAN].",
        "iban GB82WEST12345698765433": None,
        "card 4111 1111 1111 1112": None,
        "SSN: 219-09-9999": "SSN: [SSN]",
        "see 219-09-9999": None,
        "SSN 000-09-9999": None,
        "Téléphone: 01 99 00 12 34, merci": "Téléphone: [LOCAL_PHONE], merci",
        "scores 01 99 00 12 34": None,
        f'api_key = "{SECRET}"': 'api_key = "[SECRET]"',
        f"commit {SECRET}": None,
        "😀 me@10.0.0.1 😀 a@b.c": "😀 [EMAIL] 😀 [EMAIL]",
        f"a@b.{CARD}!": "[EMAIL]!",
    }
    docs_df = documents(
        spark, [document(doc_id, text) for doc_id, text in enumerate(cases)]
    )
    redacted = sorted(plain(redact_pii(docs_df)))
    assert [row[1] for row in redacted] == [
        expected or text for text, expected in cases.items()
    ]
    assert all(row[4] == len(row[1]) for row in redacted)


def test_context_keywords_adjust_score_without_dropping_base_spans(spark):
    texts = [f"visa {CARD}", CARD, f"order {CARD}", f"visa{' ' * 60}{CARD}"]
    actual = sorted(
        detect_pii(documents(spark, map(document, range(4), texts))).collect()
    )
    assert [[span.score for span in row.spans] for row in actual] == [
        [1.0],
        [0.8],
        [0.55],
        [0.8],
    ]


def test_handles_long_texts_with_many_candidate_matches(spark):
    texts = [
        "é 1.2.3.4 " * 20_000,
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 50_000 + "c",
    ]
    actual = sorted(plain(redact_pii(documents(spark, map(document, range(5), texts)))))
    assert [row[1] for row in actual] == ["é [IP] " * 20_000, *texts[1:4], "[EMAIL]"]


def test_edge_case_rows_are_unchanged(spark):
    docs_df = documents(spark, edge_case_rows())
    expected = Counter(tuple(row.values())[:4] for row in edge_case_rows())
    assert Counter(row[:4] for row in plain(redact_pii(docs_df))) == expected
    assert [row.spans for row in detect_pii(docs_df).collect()] == [[]] * len(
        edge_case_rows()
    )
    assert plain(redact_pii(documents(spark, []))) == []


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(personal_data(spark, sample_dir))
    )
