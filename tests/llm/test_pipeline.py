"""Test each pipeline stage on a synthetic corpus containing low-quality text, duplicates and PII."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.samples import (
    SCHEMA,
    document,
    documents,
    edge_case_rows,
    plain,
    generate_text,
)
from tramline.llm.corpus import get_tokenizer_path
from tramline.llm.pieces import decode_documents
from tramline.llm.queries import PIECE_MODEL
from tramline.sources.scratch import materialize


def test_each_stage_consumes_previous_stage_output(spark):
    clean_rows = [
        document(doc_id, generate_text(doc_id), source="web" if doc_id % 4 else "books")
        for doc_id in range(200)
    ]
    injected_rows = [
        document(300, generate_text(300).replace(" ", "$$$ ")),
        document(301, generate_text(1)),
        document(302, generate_text(2) + " more"),
        document(303, generate_text(303) + " someone@mail.example"),
    ]
    docs_df = documents(spark, [*clean_rows, *injected_rows, *edge_case_rows()])
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        stage_outputs.append(docs_df)
    filtered, deduplicated, redacted, mixed = map(plain, stage_outputs[:4])

    expected_ids = {*range(200), 303, 9004, 9005, 9007, 9009, 9010, None}
    assert {row[0] for row in filtered} == expected_ids | {301, 302}
    assert {row[0] for row in deduplicated} == expected_ids and len(
        deduplicated
    ) == len(expected_ids) + 1
    assert [row[1] for row in set(redacted) - set(deduplicated)] == [
        generate_text(303) + " [EMAIL]"
    ]
    assert len(redacted) == len(deduplicated) and set() < set(mixed) < set(redacted)
    decoded = decode_documents(
        stage_outputs[4], get_tokenizer_path(PIECE_MODEL)
    ).collect()
    assert len(decoded) == len(mixed) and set(decoded) == {row[:2] for row in mixed}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(pa.Table.from_pylist([], SCHEMA), tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "ids", "n_tokens", "round_trip"],
        0,
    )
