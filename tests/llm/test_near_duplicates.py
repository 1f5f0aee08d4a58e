"""Test near-duplicate grouping and connected components against brute-force references."""

import random
from fractions import Fraction
from itertools import pairwise

from riskweir.llm import near_duplicates
from riskweir.llm.components import connected_components
from riskweir.llm.corpus import ScratchSpace
from riskweir.llm.near_duplicates import group_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted,
    make_documents_df,
    apply_random_edits,
    generate_text,
    table,
    generate_texts_with_duplicates,
)
from tests.support import collect_tuples


def test_groups_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 20_000)
    rng = random.Random(3)
    cluster_text = generate_text(rng, 120)
    chain_words = generate_text(rng, 500).split()
    threshold_words = generate_text(rng, 104).split()
    texts = generate_texts_with_duplicates(seed=3)
    texts += [apply_random_edits(rng, cluster_text, n % 5) for n in range(600)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:84]).upper(),
        " ".join(threshold_words[21:]),
    ]
    rng.shuffle(texts)

    rows = collect_sorted(group_near_duplicates(make_documents_df(spark, texts)))
    expected = brute_force.near_duplicate_groups(texts, Fraction(4, 5))
    assert [row["component_id"] for row in rows] == expected
    assert [row["kept"] for row in rows] == [
        doc_id == component_id for doc_id, component_id in enumerate(expected)
    ]
    assert [row["n_shingles"] for row in rows] == [
        len(brute_force.shingles(text)) for text in texts
    ]


def test_connected_components_handles_chain_and_star_graphs(spark):
    edges = [
        *pairwise(range(24)),
        *((500, leaf) for leaf in range(100, 900)),
        (-3, -4),
        (-4, -3),
    ]
    with ScratchSpace() as scratch:
        roots = dict(
            collect_tuples(
                connected_components(table(spark, "a long, b long", edges), scratch)
            )
        )
    expected = brute_force.components(
        sorted({node for edge in edges for node in edge}), edges
    )
    assert roots.keys() == expected.keys()
    assert (
        len({(roots[node], expected_root) for node, expected_root in expected.items()})
        == len({*roots.values()})
        == 3
    )
