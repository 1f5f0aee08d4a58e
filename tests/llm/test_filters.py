"""Test line filtering, language ID, decontamination, resampling and URL filtering on synthetic data."""

import math
import os
import random
from collections import Counter

import pytest

from riskweir.llm import decontamination
from riskweir.llm.decontamination import find_contamination
from riskweir.llm.importance_resampling import fit_log_ratios, resample
from riskweir.llm.kernels import alignment
from riskweir.llm.language_id import fit_language_profiles, identify_languages
from riskweir.llm.line_frequency import remove_frequent_lines
from riskweir.llm.queries import URL_RULES
from riskweir.llm.url_filter import fit_word_model, classify_urls
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    apply_random_edits,
    generate_text,
    table,
)


def test_removes_per_host_boilerplate_and_rejects_boilerplate_heavy_documents(spark):
    rng = random.Random(4)
    bodies = [generate_text(rng, 60) for _ in range(102)]
    boilerplate = generate_text(rng, 70)
    rows = [
        (n, f"Page {n}: all rights reserved\n\n{bodies[n]}", "big") for n in range(21)
    ]
    rows += [(n, f"{bodies[n]}\nShare this\nShare this", "big") for n in range(21, 26)]
    rows += [(n, bodies[n], "big") for n in range(26, 101)]
    rows += [(101, f"PAGE 1 - All Rights Reserved!\n{bodies[101]}", "other")]
    rows += [
        (n, f"{boilerplate}\n{generate_text(rng, 30 * (n - 101))}", None)
        for n in range(102, 105)
    ]
    docs = table(spark, "doc_id long, text string, source string", rows)
    result = collect_sorted(remove_frequent_lines(docs))

    assert [row["clean_text"] for row in result[:21]] == [
        f"\n{body}" for body in bodies[:21]
    ]
    assert {
        (row["n_removed_lines"], row["n_removed_words"]) for row in result[:21]
    } == {(1, 5)}
    assert all(row["clean_text"] == row["text"] for row in result[21:102])
    assert [row["doc_id"] for row in result if not row["kept"]] == [102, 103]
    assert not any(row["base_failed"] for row in result)


def test_identifies_language_spans_in_multilingual_text(spark):
    rng = random.Random(5)
    syllables = {
        "ka": ["ka", "ki", "ku", "ta", "na"],
        "zo": ["zor", "bel", "ton", "ne", "ur"],
        "ru": ["да", "но", "ми", "ра"],
    }

    def make_text(language: str, n_words: int) -> str:
        return " ".join(
            "".join(rng.choices(syllables[language], k=3)) for _ in range(n_words)
        )

    examples = [(make_text(language, 200), language) for language in syllables] + [
        ("123", "digits")
    ]
    profiles = fit_language_profiles(table(spark, "text string, lang string", examples))
    assert profiles.languages == ["ka", "ru", "zo"]
    parts = [
        ("ka", make_text("ka", 40)),
        ("ru", "Дано"),
        ("ka", make_text("ka", 20)),
        ("zo", make_text("zo", 12)),
    ]
    mixed_text = "🙂 " + ", 12 ".join(part for _, part in parts)
    text_with_name = f"{make_text('ka', 10)} zorbelton {make_text('ka', 10)}".upper()
    texts = [mixed_text, text_with_name, "漢字", "12 + 3", "\u0301", ""]
    rows = collect_sorted(identify_languages(make_documents_df(spark, texts), profiles))

    assert [
        (span["lang"], mixed_text[span["start"] : span["end"]])
        for span in rows[0]["lang_spans"]
    ] == parts
    assert rows[0]["lang_pred"] == "ka" and 0.7 < rows[0]["score"] < 0.85
    assert [span["lang"] for span in rows[1]["lang_spans"]] == ["ka"] and rows[1][
        "score"
    ] > 0.99
    assert rows[2]["lang_pred"] in profiles.languages and rows[2]["score"] == 0
    assert [(row["lang_pred"], row["score"]) for row in rows[3:]] == [("und", 0)] * 3


def test_detects_exact_edited_and_partial_benchmark_leaks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BYTES_PER_BLOCK", 700)
    rng = random.Random(6)
    phrase = "which of the following is true"
    items = [f"{phrase} {generate_text(rng, 40)}" for _ in range(4)] + [
        "what is two plus two",
        None,
        "",
    ]
    edited_words = [
        word if i % 3 else "other" for i, word in enumerate(items[2].split())
    ]
    leaks = [(0, items[0])] * 150 + [
        (0, apply_random_edits(rng, items[0], 7)),
        (1, "“" + items[1].upper().replace(" ", ",\n") + "”"),
        (2, " ".join(edited_words)),
        (3, " ".join(items[3].split()[20:35])),
        (4, "What is two plus two?"),
    ]
    texts = [
        f"{generate_text(rng, 30)} {leak} {generate_text(rng, 30)}" for _, leak in leaks
    ]
    texts += [
        f"{generate_text(rng, 20)} {phrase} what is two plus {generate_text(rng, 50)}"
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(rng.sample(items[1].split(), 46))]
    benchmark_df = table(spark, "item_id long, text string", list(enumerate(items)))
    rows = collect_sorted(
        find_contamination(make_documents_df(spark, texts), benchmark_df)
    )

    matched_ids = [[match["item_id"] for match in row["matches"]] for row in rows]
    assert matched_ids == [[item_id] for item_id, _ in leaks] + [[]] * (
        len(texts) - len(leaks)
    )
    assert [row["contaminated"] for row in rows] == [bool(ids) for ids in matched_ids]
    assert rows[0]["matches"] == [
        {"similarity": 1.0, "item_id": 0, "start": 30, "end": 76}
    ]
    score = brute_force.local_alignment_score(items[0].split(), texts[150].split())
    assert rows[150]["similarity"] == score / (2 * 46) < 1


@pytest.mark.parametrize("n_copies", [1, 20, 2_000])
def test_detects_edited_item_regardless_of_document_frequency(spark, n_copies):
    rng = random.Random(8)
    item = generate_text(rng, 45)
    # Synthetic leak: replacing every third word leaves no intact n-gram longer than a bigram.
    leak = [word if i % 3 else "other" for i, word in enumerate(item.split())]
    texts = [
        " ".join([generate_text(rng, n % 30), *leak, generate_text(rng, n % 10)])
        for n in range(n_copies)
    ]
    texts += [generate_text(rng, 80) for _ in range(20)]
    benchmark_df = table(spark, "item_id long, text string", [(0, item)])
    rows = collect_sorted(
        find_contamination(make_documents_df(spark, texts), benchmark_df)
    )

    assert sum(row["contaminated"] for row in rows) == n_copies
    similarity = brute_force.local_alignment_score(item.split(), leak) / (2 * 45)
    assert [row["similarity"] for row in rows] == [similarity] * n_copies + [0] * 20


def test_builds_seeds_on_executors_and_checks_every_block_against_all_documents(
    spark, monkeypatch
):
    driver_pid = os.getpid()
    original_seeds_of = alignment.seeds_of

    def build_seeds_on_executor(items):
        if os.getpid() == driver_pid:
            raise RuntimeError("the items were fetched by the client")
        return original_seeds_of(items)

    monkeypatch.setattr(alignment, "seeds_of", build_seeds_on_executor)
    monkeypatch.setattr(decontamination, "BYTES_PER_BLOCK", 2_000)
    rng = random.Random(9)
    items = [generate_text(rng, 30) for _ in range(60)]
    texts = [f"{items[n]} {generate_text(rng, 20)} {items[n + 30]}" for n in range(30)]
    benchmark_df = table(spark, "item_id long, text string", list(enumerate(items)))
    rows = collect_sorted(
        find_contamination(make_documents_df(spark, texts), benchmark_df)
    )

    matches = [
        sorted((match["item_id"], match["start"]) for match in row["matches"])
        for row in rows
    ]
    assert matches == [[(n, 0), (n + 30, 50)] for n in range(30)]


def test_resampling_prefers_target_like_text_and_selects_exact_sample_size(spark):
    rng = random.Random(7)

    def make_text(extra_words: str = "") -> str:
        return " ".join(
            rng.choices("red green blue grey pink".split() + extra_words.split(), k=80)
        )

    texts = [make_text() for _ in range(60)] + [make_text("rude") for _ in range(20)]
    texts += [make_text().replace(" ", "!! ") for _ in range(20)] + [None, " "]
    docs = make_documents_df(spark, texts)
    log_ratios = fit_log_ratios(
        make_documents_df(spark, [make_text() for _ in range(30)]), docs
    )
    rows = collect_sorted(resample(docs, log_ratios, 0.6))
    assert [row["kept"] for row in rows] == [True] * 60 + [False] * 42


def test_resampling_is_proportional_to_importance_weights(spark):
    docs = make_documents_df(spark, ["heavy", "light"] * 10_000)
    target_docs = make_documents_df(spark, ["heavy"] * 3_000 + ["light"] * 1_000)
    log_ratios = fit_log_ratios(target_docs, docs, deviations=0, tolerance=1)
    rows = collect_sorted(resample(docs, log_ratios, 0.05, example_ngrams=1))
    assert math.exp(rows[0]["log_weight"] - rows[1]["log_weight"]) == pytest.approx(
        3, rel=0.01
    )
    sample_counts = Counter(row["text"] for row in rows if row["kept"])
    assert sample_counts.total() == 1_000 and 700 < sample_counts["heavy"] < 790


def test_url_filter_uses_longest_matching_rule_and_falls_back_to_classifier(spark):
    # All of these URLs are synthetic.
    expected_rules = {
        "https://A.Example.ORG/en/2?x=/es/": "org/",
        "http://example.org/en/10#top": "example.org/en/1",
        "http://www.example.org/es/": "example.org/es/",
        "http://notexample.org/es/": "org/",
        "x://example.com/fr/://y": "com/fr/",
        "http://com/de/a\nb": "com/de/",
        "http://gardennews.example.org/": "org/",
        "http://citynews.example.org/garden": "org/",
    }
    spam_urls = [
        f"http://lucky{word}jackpot.test" for word in ("casino", "poker", "bets", "ads")
    ]
    expected_predictions = {
        "http://luckyjackpot.invalid": "block",
        "http://citygarden.invalid": "allow",
    }
    edge_case_urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://ÉXAMPLE.org:80/",
    ]
    urls = [
        *expected_rules,
        *spam_urls,
        *expected_predictions,
        *edge_case_urls,
        "http://" + "a." * 50_000 + "net?q#r",
    ]
    text = "<p class='luckyjackpot'>Lucky jackpot &amp; city garden news example test invalid</p>"
    rules = [*URL_RULES, ("net", None, "block")]
    rules = table(spark, "host string, path string, verdict string", rules)
    pages = table(spark, "page_id long, url string", list(enumerate(urls)))
    word_model = fit_word_model(make_documents_df(spark, [text]))
    rows = dict(zip(urls, collect_sorted(classify_urls(pages, rules, word_model))))

    verdicts = {host + path: verdict for host, path, verdict in URL_RULES}
    for url, row in rows.items():
        assert (row["host"], row["path"]) == brute_force.split_host_and_path(url)
        assert row["rule"] == expected_rules.get(url)
    assert all(
        rows[url]["verdict"] == verdicts[rule] for url, rule in expected_rules.items()
    )
    assert {
        url: rows[url]["verdict"] for url in expected_predictions
    } == expected_predictions
    assert rows[spam_urls[0]]["host_words"] == ["lucky", "casino", "jackpot", "test"]
    assert [
        (rows[url]["verdict"], rows[url]["block_probability"])
        for url in edge_case_urls[:4]
    ] == ([("allow", None)] * 4)
