"""Test the corpus queries on the sample tables using reference SQL and held-out accuracy."""

import hashlib
import re
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest

from riskweir.llm import queries, queries_sql
from riskweir.llm.__main__ import main
from riskweir.sources.inputs import input_path
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, write_table
from tests.support import assert_same_rows, collect_tuples


def read(data_dir: str, table_name: str) -> list[dict]:
    arrow_table = pq.read_table(input_path(data_dir, table_name))
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


@pytest.fixture(scope="module")
def with_odd_texts(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [tuple(row.values()) for row in read(sample_dir, "documents")]
    rows += [(-1 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    write_table(data_dir, "documents", rows)
    return data_dir


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rules, queries_sql.QUALITY_RULES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_words, queries_sql.REPEATED_WORDS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, with_odd_texts, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(input_path(with_odd_texts, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, with_odd_texts).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def test_repeated_bytes_summary_matches_brute_force(spark, with_odd_texts):
    texts = [row["text"] or "" for row in read(with_odd_texts, "documents")]
    rows = collect_sorted(queries.repeated_bytes(spark, with_odd_texts))
    for row, text, removed in zip(
        rows, texts, brute_force.find_duplicate_byte_offsets(texts, 200), strict=True
    ):
        expected_bytes = bytes(
            byte for i, byte in enumerate(text.encode()) if i not in removed
        )
        assert row["kept_sha256"] == hashlib.sha256(expected_bytes).hexdigest()
        assert (row["n_removed"], row["n_spans"]) == (
            len(removed),
            len(brute_force.spans(removed)),
        )


@pytest.mark.parametrize("query", [queries.quality_rules, queries.source_mix])
def test_query_runs_no_python_on_executors(spark, sample_dir, query, capsys):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_language_id_accuracy_on_held_out_documents(spark, larger_sample_dir):
    docs = read(larger_sample_dir, "documents")
    rows = zip(
        collect_sorted(queries.languages(spark, larger_sample_dir)), docs, strict=True
    )
    assert (
        mean(row["lang_pred"] == doc["lang"] for row, doc in rows if row["held_out"])
        > 0.97
    )


def test_contamination_flags_match_benchmark_ngram_overlap(spark, larger_sample_dir):
    def extract_ngrams(row: dict) -> set[tuple]:
        words = [word.strip(".,!|#*$%&") for word in row["text"].lower().split()]
        return set(brute_force.sliding_windows(tuple(filter(None, words)), 8))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read(larger_sample_dir, "benchmark"))
    )
    expected = [
        bool(benchmark_ngrams & extract_ngrams(doc))
        for doc in read(larger_sample_dir, "documents")
    ]
    rows = collect_sorted(queries.contamination(spark, larger_sample_dir))
    assert any(expected) and [row["contaminated"] for row in rows] == expected


def test_quality_sample_prefers_high_quality_non_toxic_documents(
    spark, larger_sample_dir
):
    is_sampled = dict(
        collect_tuples(
            queries.quality_sample(spark, larger_sample_dir)["doc_id", "kept"]
        )
    )
    labels = read(larger_sample_dir, "labels")
    assert (
        mean(
            is_sampled[label["doc_id"]]
            for label in labels
            if label["quality"] and not label["toxic"]
        )
        > 0.9
    )
    assert (
        mean(
            is_sampled[label["doc_id"]]
            for label in labels
            if label["toxic"] or not label["quality"]
        )
        < 0.25
    )


def test_url_filter_classifies_every_page_and_blocks_spam_hosts(
    spark, larger_sample_dir
):
    rows = collect_sorted(queries.url_verdicts(spark, larger_sample_dir))
    url_parts = [
        brute_force.split_host_and_path(page["url"])
        for page in read(larger_sample_dir, "pages")
    ]
    assert [(row["host"], row["path"]) for row in rows] == url_parts
    unmatched_rows = [row for row in rows if row["rule"] is None]
    assert (
        mean(
            row["verdict"] == "allow"
            for row in unmatched_rows
            if "-" not in row["host"]
        )
        > 0.9
    )
    spam_rows = [
        row for row in unmatched_rows if re.search("casino|pills|bets", row["host"])
    ]
    assert {row["verdict"] for row in spam_rows} == {"block"}


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_documents(
    spark, larger_sample_dir
):
    rows = [
        row
        for row in collect_sorted(queries.model_scores(spark, larger_sample_dir))
        if row["held_out"]
    ]
    assert sum(row["score"] for row in rows) > sum(row["base_score"] for row in rows)


def test_cli_source_mix_output_is_reproducible(spark, sample_dir, tmp_path):
    main(["source_mix", "--data", sample_dir, "--output", f"{tmp_path}/mix"], spark)
    rerun_df = queries.source_mix(spark, sample_dir)
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/mix")) == collect_sorted(
        rerun_df
    )
