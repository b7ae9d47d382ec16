"""Tests for the built-in queries and corpus pipeline on generated data and edge cases."""

from __future__ import annotations

import hashlib
import shutil
from functools import partial

import pandas as pd
import pytest

import corpus_pipeline
from gpumeter.llm import queries
from gpumeter.llm.pii import match_patterns
from gpumeter.runtime import run_concurrently
from gpumeter.sources.scratch import materialize
from tests.builders import collect_sorted
from tests.compare import assert_same, run_sql
from tests.llm.corpora import table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL, id="substring_dedup"
        ),
        pytest.param(queries.url_filter, queries.URL_FILTER_SQL, id="url_filter"),
        pytest.param(queries.top_k_search, queries.TOP_K_SEARCH_SQL, id="top_k_search"),
    ],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    assert_same(query(spark, small_data), run_sql(statement, small_data))


def test_quality_classifier_accuracy_on_held_out_documents(spark, medium_data):
    predictions = (
        queries.quality_scores(spark, medium_data).where("held_out").toPandas()
    )
    labeled = predictions.merge(read_table(medium_data, "labels"))
    assert len(labeled) > 50 and (labeled.predicted == labeled.quality).mean() >= 0.95


def test_language_id_accuracy_on_held_out_documents(spark, medium_data):
    predictions = queries.language_id(spark, medium_data).where("held_out").toPandas()
    labeled = predictions.merge(read_table(medium_data, "documents"))
    assert len(labeled) > 150 and (labeled.lang_pred == labeled.lang).mean() >= 0.98


def test_pii_spans_are_counted_and_hashed(spark, tmp_path):
    # The email address and phone number are synthetic.
    rows = [
        (1, "é +1 202 555 0100 or a@b.co", "en", "web", 27),
        (2, None, None, None, None),
    ]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    expected_spans = "phone:2:17,email:21:27"
    assert collect_sorted(queries.pii_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            0,
            1,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_queries_handle_invalid_utf8_and_control_characters(
    spark, small_data, tmp_path
):
    # Synthetic, deliberately malformed text.
    malformed = [
        b"caf\xe9 \xff\xfe",
        b"cut off \xf0\x9f",
        b"\xed\xa0\x80",
        b"nul\0 \x1c \x85",
    ]
    binary_df = table(
        spark,
        enumerate(text * 20 for text in malformed * 2),
        "doc_id long, text binary",
    )
    docs_df = binary_df.selectExpr("doc_id", "string(text) AS text", "'en' AS lang")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_data}/{name}.parquet", tmp_path)

    def count_rows(query):
        return len(query(spark, str(tmp_path)).collect())

    query_fns = [
        queries.substring_dedup,
        queries.best_fit_packing,
        queries.decontamination,
    ]
    query_fns += [
        queries.simhash_dedup,
        queries.pii_spans,
        queries.quality_scores,
        queries.language_id,
    ]
    assert run_concurrently(
        spark, [partial(count_rows, query) for query in query_fns]
    ) == [8] * len(query_fns)


def test_each_stage_processes_previous_stage_output(spark, small_data):
    docs_df = queries.read_table(spark, small_data, "documents")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_data), name)
        outputs.append(docs_df.toPandas())
    high_quality, deduplicated, decontaminated, redacted, packed = outputs
    assert all(
        list(output.columns) == corpus_pipeline.COLUMNS for output in outputs[:-1]
    )

    labels = read_table(small_data, "labels")
    assert (labels.doc_id.isin(high_quality.doc_id) == labels.quality).mean() >= 0.9
    assert deduplicated.text.is_unique and set(deduplicated.doc_id) < set(
        high_quality.doc_id
    )
    benchmark_texts = read_table(small_data, "benchmark").text
    is_contaminated = deduplicated.text.map(
        lambda text: any(item in text for item in benchmark_texts)
    )
    assert is_contaminated.any() and set(decontaminated.doc_id) == set(
        deduplicated.doc_id[~is_contaminated]
    )
    assert (
        decontaminated.text.map(match_patterns).any()
        and not redacted.text.map(match_patterns).any()
    )
    assert (redacted.n_chars == redacted.text.str.len()).all()
    assert (
        decontaminated.text[~decontaminated.text.str.contains(r"\d")]
        .isin(redacted.text)
        .all()
    )
    assert set(packed.doc_id) == set(redacted.doc_id) == set(decontaminated.doc_id)
    assert packed.groupby("sequence_id").length.sum().max() <= queries.SEQUENCE_TOKENS


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.keep_good_quality, [None, 3, 3]),
        (corpus_pipeline.keep_one_per_group, [None, 1, 3]),
        (corpus_pipeline.keep_uncontaminated, [1, 2, 3, 3]),
        (corpus_pipeline.redact_personal_data, [None, 1, 2, 3, 3]),
        (corpus_pipeline.pack_sequences, [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_case_rows(spark, medium_data, stage, ids):
    benchmark_texts = read_table(medium_data, "benchmark").text
    reversed_text = " ".join(reversed(" ".join(benchmark_texts[:4]).split()))
    rows = [(1, None, None, None, None), (2, "", "en", "web", 0)]
    rows += [
        (None, "\n".join(benchmark_texts) * 20, "en", "web", 1),
        *[(3, reversed_text, "en", "web", 1)] * 2,
    ]
    result_df = stage(
        spark,
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)),
        medium_data,
    )
    docs_df = (
        result_df.where("piece = 0") if "piece" in result_df.columns else result_df
    )
    assert collect_sorted(docs_df, "doc_id") == list(zip(ids))


def test_pipeline_handles_empty_tables(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = queries.read_table(spark, small_data, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", f"{tmp_path}/sequences"], spark
    )
    assert (
        collect_sorted(
            spark.read.parquet(f"{tmp_path}/sequences"), "sequence_id", "token_ids"
        )
        == []
    )
