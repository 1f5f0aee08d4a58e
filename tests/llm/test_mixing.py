"""Test per-source targets and Pareto sampling against a pure Python reference."""

import random
from collections import defaultdict
from itertools import accumulate
from math import ceil, sqrt

import pytest

from riskweir.llm import mixing
from riskweir.llm.corpus import uniform
from riskweir.llm.mixing import mix_sources, explode_copies, cyclic_weights
from tests.llm.corpora import collect_sorted, table
from tests.support import collect_tuples

DOC_COUNTS_BY_SOURCE = {
    "B": 900,
    "a": 300,
    "b": 5,
    "empty": 2,
    "é": 400,
    "𝔞": 60,
    None: 700,
}
SOURCE_WEIGHTS = dict(zip(DOC_COUNTS_BY_SOURCE, [3, 1, 2] * 3))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    sources = [
        source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
    ]
    sizes = [
        0 if source == "empty" else int(rng.lognormvariate(3, 1)) for source in sources
    ]
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (size, source) in enumerate(zip(sizes, sources))
    ]
    return table(spark, "doc_id long, text string, source string", rows)


def compute_redistributed_targets(sizes: dict, word_budget: float) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (word_budget - sum(capped.values())) / sum(
            SOURCE_WEIGHTS[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * SOURCE_WEIGHTS[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * SOURCE_WEIGHTS[source] for source in uncapped
            }
        capped |= newly_capped


@pytest.mark.parametrize("cells", [4, mixing.RANK_CELLS])
def test_samples_lowest_ranked_documents_up_to_each_source_target(
    spark, docs, monkeypatch, cells
):
    monkeypatch.setattr(mixing, "RANK_CELLS", cells)
    mixed_df = mix_sources(
        docs.repartition(cells % 7), cyclic_weights(docs, [3, 1, 2]), volume=1.5
    )
    draws = dict(
        collect_tuples(
            spark.range(docs.count()).toDF("key").select("key", uniform(0, "mixing"))
        )
    )
    by_source = defaultdict(list)
    for row in collect_sorted(mixed_df):
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }

    for source, target in compute_redistributed_targets(
        sizes, 1.5 * sum(sizes.values())
    ).items():
        assert {row["source_size"] for row in by_source[source]} == {sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in by_source[source])
        rows = [row for row in by_source[source] if row["size"]]
        full_epochs, remainder = divmod(target, max(sizes[source], 1))
        weighted_size = sum(row["size"] * ceil(sqrt(row["size"])) for row in rows)

        def odds_ratio(row: dict) -> float:
            inclusion_prob = min(ceil(sqrt(row["size"])) * remainder / weighted_size, 1)
            draw = draws[row["doc_id"]]
            return (
                draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob
                if inclusion_prob
                else 0
            )

        rows.sort(key=odds_ratio)
        cumulative_sizes = accumulate(row["size"] for row in rows)
        expected = [
            full_epochs + (total - row["size"] / 2 <= remainder)
            for row, total in zip(rows, cumulative_sizes)
        ]
        assert [row["copies"] for row in rows] == expected
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
            for row in rows
        )
        assert sum(row["taken"] for row in rows) == pytest.approx(target, rel=0.02)


def test_excludes_sources_without_positive_weight_and_explodes_copies(spark, docs):
    weights = table(
        spark, "source string, weight double", [("b", 1.0), ("a", None), ("B", -1.0)]
    )
    mixed_df = explode_copies(mix_sources(docs, weights))
    assert (
        sorted(collect_tuples(mixed_df.select("source", "copy")))
        == [("b", 1)] * 5 + [("b", 2)] * 5
    )
