"""Synthetic documents and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Syllables used to generate text in three synthetic languages.
SYLLABLES = {
    "en": "th er ing on an ed ly st sh ea nd ou wh ble at in".split(),
    "de": "sch ung ein keit ge be ver ä ü tz pf lich ie ach zu ß".split(),
    "ru": "но ст то на ен ов ни ра во ко ро по ли пр ая ый".split(),
}
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """
    key key_ x strata stratum kept n_words distance cell probability draw topic spans digest size item first count
    class_id ids shard offset n_tokens host rule verdict label fold suffix license directory score mixture rank block
""".split()


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    parts = []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(
            (word.capitalize() if i % 9 == 0 else word)
            + rng.choice([" "] * 14 + [", ", ". ", ".\n"])
        )
    return "".join(parts).strip()


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def edge_case_rows() -> list[dict]:
    """Return rows covering nulls in each column, empty and very long texts, a duplicate row and an id collision."""
    return [
        document(9001, None),
        document(9002, ""),
        document(9003, " \n\t\r\v\f "),
        document(9004, generate_text(9004), lang=None),
        document(9005, generate_text(9005), source=None),
        document(None, generate_text(9006)),
        document(None, None, None, None),
        document(9007, generate_text(9007, 60_000)),
        document(9008, "x" * 50_000),
        *[document(9009, generate_text(9009))] * 2,
        document(9010, generate_text(9010)),
        document(9010, generate_text(9011)),
        document(-1, "😀 größer\u00a0als\u2003漢字\x1c\x85 \x00"),
    ]


def documents(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA)).repartition(3)
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def plain(rows: DataFrame) -> list[tuple]:
    """Collect the document columns as tuples, asserting that the extra columns are unchanged."""
    collected_rows = rows.collect()
    assert rows.columns == SCHEMA.names + CONFLICTING_COLUMNS
    assert all(
        row[len(SCHEMA) :] == ("extra",) * len(CONFLICTING_COLUMNS)
        for row in collected_rows
    )
    return [row[: len(SCHEMA)] for row in collected_rows]


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
