"""Test that every pipeline stage is applied and that clean documents are left unchanged."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.corpora import (
    collect_sorted,
    apply_random_edits,
    generate_text,
    table,
    write_table,
)

BENCHMARK_ITEM = generate_text(random.Random(11), 25)
CONFLICTING_COLUMNS = [
    "key",
    "score",
    "KEPT",
    "clean_text",
    "contaminated",
    "copies",
    "copy",
    "a.b",
]

# Document IDs from `odd_docs` that each stage should retain.
EXPECTED_IDS_BY_STAGE = {
    "language_id": [1, 1, 4, 5, None],
    "near_dedup": [1, 2, 3, 4, 5, None],
    "suffix_dedup": [4, 5, None],
    "decontamination": [1, 1, 2, 3, 4, None],
    "mixing": [1, 1, 4, 5, None],
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(12)
    rows = [(1, generate_text(rng, 80), "xx", "a")] * 2 + [
        (2, None, None, None),
        (3, "", "xx", "a"),
        (4, generate_text(rng, 30_000), None, "a"),
        (5, f"{generate_text(rng, 90)} {BENCHMARK_ITEM}", "xx", "a"),
        (None, generate_text(rng, 70), "xx", None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    schema += "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return table(spark, schema, [(*row, None, *CONFLICTING_COLUMNS) for row in rows])


@pytest.fixture(scope="module")
def benchmark_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("benchmark"))
    write_table(data_dir, "benchmark", [(0, BENCHMARK_ITEM)])
    return data_dir


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stage_retains_expected_edge_case_rows(spark, odd_docs, benchmark_dir, name):
    result = dict(STAGES)[name](spark, odd_docs, benchmark_dir)
    if name == "mixing":
        result = result.filter("copy = 1").drop("copy")
    assert tuple(result.columns) == DOCUMENT_COLUMNS
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        EXPECTED_IDS_BY_STAGE[name]
    )


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stage_handles_empty_input(spark, odd_docs, benchmark_dir, name):
    assert dict(STAGES)[name](spark, odd_docs.limit(0), benchmark_dir).isEmpty()


def test_pipeline_removes_invalid_duplicate_and_contaminated_text(spark, tmp_path):
    rng = random.Random(10)
    clean_texts = [generate_text(rng, 150) for _ in range(30)]
    passage, item, prefix, suffix = (
        generate_text(rng, n_words) for n_words in (60, 25, 40, 40)
    )
    texts = [*clean_texts, f"{prefix}\n{passage}", f"{passage}\t{suffix}"]
    texts += [
        None,
        "12 34",
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
        passage,
    ]
    texts += [f"{generate_text(rng, 90)} {item}"]
    tables = {
        "documents": [
            (doc_id, text, "xx", "only", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        "benchmark": [(0, item)],
    }
    for name, rows in tables.items():
        write_table(str(tmp_path), name, rows)

    result = collect_sorted(corpus_pipeline.run(spark, str(tmp_path)))
    expected = [*clean_texts, f"{prefix}\n", f"\t{suffix}"]
    assert [row["text"] for row in result if row["copy"] == 1] == expected
    assert all(row["n_chars"] == len(row["text"]) for row in result)
    n_sampled_words, n_clean_words = (
        len(" ".join(corpus).split())
        for corpus in ([row["text"] for row in result], expected)
    )
    assert abs(n_sampled_words - 1.5 * n_clean_words) <= 75
