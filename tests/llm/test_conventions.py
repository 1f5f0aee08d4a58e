"""Contract tests for how every corpus operator handles edge-case input."""

import random
from collections import Counter

import pytest

from riskweir.llm.corpus import Corpus
from riskweir.llm.decontamination import find_contamination
from riskweir.llm.importance_resampling import fit_log_ratios, resample
from riskweir.llm.language_id import fit_language_profiles, identify_languages
from riskweir.llm.line_frequency import remove_frequent_lines
from riskweir.llm.mixing import mix_sources, cyclic_weights
from riskweir.llm.near_duplicates import group_near_duplicates
from riskweir.llm.substring_dedup import remove_repeated_words
from riskweir.llm.suffix_dedup import remove_repeated_bytes
from riskweir.llm.suffix_tree import fit_suffix_tree, score_texts
from riskweir.llm.url_filter import fit_word_model, classify_urls
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import collect_tuples

DUPLICATE_TEXT = generate_text(random.Random(0), 80)
CONFLICTING_COLUMNS = [
    "key",
    "id",
    "salt",
    "n",
    "count",
    "spans",
    "label",
    "column_0",
    "a.b",
]
OVERWRITTEN_COLUMNS = ["KEPT", "score", "size", "host"]


def judge_as_urls(docs):
    rules = table(docs.sparkSession, "host string, path string, verdict string", [])
    return classify_urls(
        docs, rules, fit_word_model(docs), id_column="doc_id", url_column="text"
    )


def mix_up_to_the_caps(docs):
    return mix_sources(docs, cyclic_weights(docs, [1]), volume=9)


# name -> (operator, output column, expected value for null text, expected values for two duplicates)
OPERATORS = {
    "lines": (remove_frequent_lines, "kept", False, [True, True]),
    "languages": (
        lambda docs: identify_languages(docs, fit_language_profiles(docs)),
        "lang_pred",
        "und",
        ["xx", "xx"],
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.filter("doc_id = -7"), item_id_column="doc_id"
        ),
        "contaminated",
        False,
        [True, True],
    ),
    "resampling": (
        lambda docs: resample(docs, fit_log_ratios(docs.limit(0), docs), 1.0),
        "kept",
        False,
        [True, True],
    ),
    "urls": (judge_as_urls, "verdict", "allow", ["allow", "allow"]),
    "near duplicates": (group_near_duplicates, "kept", True, [False, True]),
    "mixing": (mix_up_to_the_caps, "copies", 0, [2, 2]),
    "bytes": (remove_repeated_bytes, "clean_text", None, ["", ""]),
    "scores": (
        lambda docs: score_texts(docs, fit_suffix_tree(docs)),
        "n_tokens",
        1,
        [81, 81],
    ),
    "words": (remove_repeated_words, "clean_text", None, ["", DUPLICATE_TEXT]),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(-7, DUPLICATE_TEXT, "xx", "a")] * 2 + [
        (2**62, generate_text(random.Random(1), 60_000), None, "a")
    ]
    rows += [
        (i // 2 or None, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    extra_columns = CONFLICTING_COLUMNS + OVERWRITTEN_COLUMNS
    schema = "doc_id long, text string, lang string, source string"
    schema += "".join(f", `{name}` string" for name in extra_columns)
    return table(spark, schema, [(*row, *extra_columns) for row in rows])


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_columns(odd_docs, name):
    operator, column, expected_for_null, expected_for_duplicates = OPERATORS[name]
    result = operator(odd_docs)
    assert len({col_name.lower() for col_name in result.columns}) == len(result.columns)
    rows = result.toArrow().to_pylist()
    input_counts = Counter(collect_tuples(odd_docs.select("doc_id", "text")))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == input_counts
    assert all(
        row[col_name] == col_name for row in rows for col_name in CONFLICTING_COLUMNS
    )
    assert [row[column] for row in rows if row["text"] is None] == [expected_for_null]
    assert (
        sorted(row[column] for row in rows if row["doc_id"] == -7)
        == expected_for_duplicates
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(odd_docs, name):
    operator, column, *_ = OPERATORS[name]
    assert operator(odd_docs.limit(0)).select(column).isEmpty()


def test_surrogate_keys_follow_id_sort_order(spark):
    docs = table(spark, "name string", [("b",), (None,), ("a",), ("b",), ("é",)])
    keyed_df = Corpus(docs, id="name").rows.select("key", "id")
    assert sorted(collect_tuples(keyed_df)) == list(
        enumerate(["a", "b", "b", "é", None])
    )
