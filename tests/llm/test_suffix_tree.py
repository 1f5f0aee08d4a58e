"""Compare the distributed suffix tree with a dictionary-based reference implementation."""

import random

import pytest
from pyspark.sql.functions import udf

from riskweir.llm import parcels
from riskweir.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    collect_sorted,
    make_documents_df,
)


def test_scores_match_reference_and_beat_unigram_baseline(spark, monkeypatch):
    monkeypatch.setattr(parcels, "RECORDS_PER_BUCKET", 200)
    rng = random.Random(9)
    phrases = ["a b c d", "e b c f", "g h c a", "b g", "É é", "A", *VOCABULARY[:150]]
    weights = [1 / rank for rank in range(1, len(phrases) + 1)]
    texts = [
        " ".join(rng.choices(phrases, weights, k=rng.randrange(40))) for _ in range(200)
    ]
    training = texts[:160] + EDGE_CASE_TEXTS[:5]
    held_out = texts[160:] + EDGE_CASE_TEXTS
    reference = brute_force.SuffixTree(training, 3, 0.002, 0.02, 0.75)
    assert {len(context) for context in reference.contexts} == {0, 1, 2, 3}
    for context in [(), ("b", "c")]:
        tokens = [*reference.after[()], "any unknown word"]
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)

    model = fit_suffix_tree(make_documents_df(spark, training), min_share=0.002)
    assert (
        model.tree.in_use.sum() == len(reference.contexts) < len(model.tree.in_use) / 2
    )
    rows = collect_sorted(
        score_texts(make_documents_df(spark, held_out + training), model)
    )
    for row in rows:
        tokens = [token for _, token in reference.events(row["text"])]
        assert (
            row["n_tokens"] == len(tokens)
            and row["train_tokens"] == reference.after[()].total()
        )
        assert row["n_known"] == sum(token in reference.after[()] for token in tokens)
        assert (row["base_score"], row["score"]) == pytest.approx(
            reference.scores(row["text"])
        )
    assert sum(row["score"] - 0.8 * row["base_score"] for row in rows[:40]) > 0


@pytest.mark.parametrize(("max_depth", "min_share"), [(3, 0.02), (3, 0.5), (1, 0.05)])
def test_scoring_uses_contexts_too_rare_to_broadcast(spark, max_depth, min_share):
    rng = random.Random(10)
    phrases = [
        "a b c d",
        "e b c f",
        "g h c a",
        "b g",
        "x y z u",
        "w y z v",
        *VOCABULARY[:60],
    ]
    weights = [1 / rank for rank in range(1, len(phrases) + 1)]
    texts = [
        " ".join(rng.choices(phrases, weights, k=rng.randrange(16))) for _ in range(540)
    ]
    training = texts[:500] + EDGE_CASE_TEXTS[:5]
    held_out = texts[500:] + EDGE_CASE_TEXTS
    n_tokens = sum(len(brute_force.tokenize(text)) + 1 for text in training)
    reference = brute_force.SuffixTree(training, max_depth, 39.5 / n_tokens, 0.02, 0.75)
    rare = [
        ctx
        for ctx in reference.contexts
        if reference.after[ctx].total() < min_share * n_tokens
    ]
    assert {len(context) for context in rare} == set(range(1, max_depth + 1))

    model = fit_suffix_tree(
        make_documents_df(spark, training), max_depth=max_depth, min_share=min_share
    )
    assert len(model.tree.keys) <= 1 + (max_depth + 1) / min_share
    for row in collect_sorted(
        score_texts(make_documents_df(spark, held_out + training), model)
    ):
        assert (row["base_score"], row["score"]) == pytest.approx(
            reference.scores(row["text"])
        )


def test_fitting_and_scoring_each_scan_input_once(spark, monkeypatch):
    monkeypatch.setattr(parcels, "BITS_PER_SHUFFLE", 3)
    rng = random.Random(11)
    read_count = spark.sparkContext.accumulator(0)
    texts = [
        " ".join(rng.choices(["a b c d", "e b c f", "b g"], k=8)) for _ in range(40)
    ]

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs_df = make_documents_df(spark, texts).withColumn("text", count_reads("text"))
    model = fit_suffix_tree(docs_df, min_share=0.2)
    assert model.rare and read_count.value == len(texts)
    rows = collect_sorted(score_texts(docs_df, model).drop("text"))
    assert read_count.value == 2 * len(texts)
    reference = brute_force.SuffixTree(
        texts, 3, 39.5 / rows[0]["train_tokens"], 0.02, 0.75
    )
    for row, text in zip(rows, texts, strict=True):
        assert (row["base_score"], row["score"]) == pytest.approx(
            reference.scores(text)
        )


def test_rejects_tree_that_could_exceed_broadcast_limit(spark):
    with pytest.raises(ValueError, match="nodes"):
        fit_suffix_tree(make_documents_df(spark, ["a"]), min_share=1e-9)
