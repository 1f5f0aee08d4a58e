"""Word segmentation for names made of concatenated words."""

import math
import re
from collections.abc import Mapping

MAX_WORD_LETTERS = 24

# Log probabilities in nats: an unknown word scores like a very rare word, plus a per-letter penalty.
_UNKNOWN_WORD, _UNKNOWN_LETTER = -14.0, -2.0

_LETTERS_OR_DIGITS = re.compile(r"[^\W\d_]+|\d+")


def split_words(name: str, log_probabilities: Mapping[str, float]) -> list[str]:
    """Split a name into lowercase words and numbers using Viterbi segmentation."""
    runs = _LETTERS_OR_DIGITS.findall(name.lower())
    return [
        word for run in runs for word in most_probable_split(run, log_probabilities)
    ]


def most_probable_split(text: str, log_probabilities: Mapping[str, float]) -> list[str]:
    """Return the segmentation that maximizes the product of unigram probabilities."""
    best, best_unknown = [(0.0, 0)], (-math.inf, 0)
    for end in range(1, len(text) + 1):
        score, start = max(best_unknown, (best[-1][0] + _UNKNOWN_WORD, end - 1))
        best_unknown = score + _UNKNOWN_LETTER, start
        known_candidates = (
            (best[start][0] + log_probabilities.get(text[start:end], -math.inf), start)
            for start in range(max(end - MAX_WORD_LETTERS, 0), end)
        )
        best.append(max(best_unknown, *known_candidates))
    words, end = [], len(text)
    while end:
        start = best[end][1]
        words.append(text[start:end])
        end = start
    return words[::-1]
