import numpy as np

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_words,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import REFERENCE_TOKENIZERS
from tests.llm.test_packing import check_sequence_lengths
from tonearm.llm.queries import BYTE_TOKENIZER


def write_corpus_tables(spark, data_dir, docs, labels) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels")
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path, monkeypatch):
    # The toxic term and the credential are synthetic test data.
    clean = [(n, generate_text(n, 60)) for n in range(100, 200)]
    toxic = [(n, f"{generate_text(n, 60)} grumbo") for n in range(200, 240)]
    labels = [(n, int(n >= 200)) for n in range(100, 235)]
    original = (300, generate_text(300, 200))
    dedup_and_spam_rows = [
        original,
        (301, mutate_words(original[1], 1, 0)),
        (302, "spam " * 80),
    ]
    secret_row = (303, f"{generate_text(303, 60)} password=made-up")
    docs = with_conflicting_columns(
        documents(
            spark, [*clean, *toxic, *dedup_and_spam_rows, secret_row, *EDGE_CASE_ROWS]
        )
    )

    def with_input_checks(stage):
        def run(spark, input_df, sf_dir):
            assert input_df.dtypes == docs.dtypes
            assert input_df.filter("n_chars != length(text)").isEmpty()
            return stage(spark, input_df, sf_dir)

        return run

    stages = [
        (name, with_input_checks(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, docs, labels)
    ).collect()

    check_sequence_lengths(chunks, 2048)
    full_doc_chunks = [chunk for chunk in chunks if chunk.length == chunk.doc_tokens]
    decode = REFERENCE_TOKENIZERS[BYTE_TOKENIZER].decode
    texts = [
        (chunk.doc_id, decode(np.frombuffer(chunk.ids, "<u4")[:-1].tolist()))
        for chunk in full_doc_chunks
    ]
    valid_edge_cases = [
        (6, generate_text(6, 80)),
        (8, generate_text(8, 70)),
        (8, generate_text(9, 90)),
        (None, generate_text(10, 60)),
    ]
    masked_row = (303, f"{generate_text(303, 60)} password=[SECRET]")
    assert to_sorted_tuples(texts) == to_sorted_tuples(
        [*clean, original, masked_row, *valid_edge_cases]
    )
    assert {chunk.doc_id for chunk in chunks if chunk not in full_doc_chunks} == {
        2**63 - 1
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path, no_documents):
    data_dir = write_corpus_tables(spark, tmp_path, no_documents, [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
