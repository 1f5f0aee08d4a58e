"""Test byte-level and word-level exact deduplication against brute-force references."""

import pytest

from riskweir.llm import parcels, suffix_dedup
from riskweir.llm.substring_dedup import remove_repeated_words
from riskweir.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted,
    make_documents_df,
    generate_texts_with_duplicates,
)


@pytest.fixture(params=["small", "as if large"])
def width_scale(request, monkeypatch) -> float:
    """Return the window width multiplier.

    The large-scale case forces a multi-stage shuffle, splits skewed buckets and uses
    irregular window widths.
    """
    if request.param == "small":
        return 1
    monkeypatch.setattr(parcels, "BITS_PER_SHUFFLE", 4)
    monkeypatch.setattr(parcels, "RECORDS_PER_BUCKET", 300)
    monkeypatch.setattr(parcels, "RECORDS_PER_PARCEL", 50)
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_BUCKET", 4)
    return 0.35


def test_removes_all_occurrences_of_repeated_bytes(spark, width_scale):
    texts = generate_texts_with_duplicates(seed=1)
    width = int(200 * width_scale)
    rows = collect_sorted(
        remove_repeated_bytes(make_documents_df(spark, texts), min_bytes=width)
    )
    expected = brute_force.find_duplicate_byte_offsets(texts, width)
    for row, text, removed in zip(rows, texts, expected, strict=True):
        content = (text or "").encode()
        assert (row["n_bytes"], row["n_removed"]) == (len(content), len(removed))
        assert row["removed_spans"] == brute_force.spans(removed)
        assert row["kept_bytes"] == bytes(
            byte for i, byte in enumerate(content) if i not in removed
        )
        masked = bytes(0xFF if i in removed else byte for i, byte in enumerate(content))
        assert row["clean_text"] == (text and masked.decode(errors="ignore"))


def test_removes_later_occurrences_of_repeated_words(spark, width_scale):
    texts = generate_texts_with_duplicates(seed=2)
    width = int(20 * width_scale)
    rows = collect_sorted(
        remove_repeated_words(make_documents_df(spark, texts), min_words=width)
    )
    for row, text, removed in zip(
        rows,
        texts,
        brute_force.find_duplicate_word_positions(texts, width),
        strict=True,
    ):
        words = brute_force.tokenize(text)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert row["removed_spans"] == brute_force.spans(removed)
        expected_words = [word for i, word in enumerate(words) if i not in removed]
        assert brute_force.tokenize(row["clean_text"]) == expected_words
        assert removed or row["clean_text"] == text
