import duckdb
import numpy as np
import pytest

from tests.compare import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text
from tonearm.llm.definitions import TEXT_METRICS_SQL
from tonearm.llm.documents import read_table
from tonearm.llm.quality import drop_low_quality, fit_prior, evaluate_document_quality
from tonearm.llm.queries import quality_verdicts


def assert_metrics_match_reference(quality_df, docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = connection.sql(TEXT_METRICS_SQL).to_arrow_table()
    assert_tables_equal(quality_df.select(*expected.column_names), expected)


def test_sample_quality_results_match_labels(spark, sample_folder):
    quality_df = quality_verdicts(spark, sample_folder)
    assert_metrics_match_reference(quality_df, read_table(spark, sample_folder))
    labelled_rows = quality_df.join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    ).collect()
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in labelled_rows
    )


def test_quality_rules_and_threshold_boundaries(spark):
    cases = {
        generate_text(1, 50): [],
        generate_text(1, 49): ["too_short"],
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}": [],
        f"{generate_text(1, 15)} {generate_text(2, 29)} {generate_text(1, 15)}": [
            "repetitive"
        ],
        generate_text(1, 60) + "\nmenu" * 5 + "\n \n \n": ["same_lines"],
        generate_text(1, 50) + "#" * 5: [],
        generate_text(1, 50) + "#" * 6: ["symbols"],
        " ".join(map(chr, range(0x400, 0x440))): ["short_words"],
        generate_text(1, 50) + "x" * 800: ["long_words"],
    }
    docs = documents(spark, list(enumerate(cases)))
    quality_df = evaluate_document_quality(docs)
    assert [row.failed_rules for row in sorted(quality_df.collect())] == list(
        cases.values()
    )
    assert_metrics_match_reference(quality_df, docs)


def test_rejects_host_only_with_sufficient_evidence(spark):
    counts_by_host = {f"site{n}.example": (18, 2) for n in range(30)}
    counts_by_host |= {"https://me@WWW.Farm.example:80/a?b": (10, 90)}
    counts_by_host |= {"new.example": (1, 3), None: (1, 90)}
    rows = [
        (0, text, host)
        for host, (num_passing, num_failing) in counts_by_host.items()
        for text in [generate_text(1, 60)] * num_passing + ["junk"] * num_failing
    ]
    passing_rows = (
        evaluate_document_quality(documents(spark, rows))
        .filter("size(failed_rules) = 0")
        .collect()
    )
    assert {row.domain for row in passing_rows if not row.kept} == {"farm.example"}
    rates = {row.domain: row.host_failure_rate for row in passing_rows}
    assert (
        rates["site0.example"]
        < rates["new.example"]
        < 0.5
        < rates["farm.example"]
        < 0.9
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 80, 5000)
    host_stats = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(4, 16, 5000)).tolist()
    )
    prior = fit_prior(
        spark.createDataFrame(host_stats, "documents long, failures long")
    )
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.2, 0.03),
        pytest.approx(20, 0.2),
    )


def test_evaluates_edge_case_rows_independently(odd, no_documents):
    assert_metrics_match_reference(evaluate_document_quality(odd), odd)
    filtered_df = drop_low_quality(odd)
    assert filtered_df.columns == odd.columns
    expected = [row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 50]
    assert to_sorted_tuples(
        row[:2] for row in filtered_df.collect()
    ) == to_sorted_tuples(expected)
    assert drop_low_quality(no_documents).collect() == []
