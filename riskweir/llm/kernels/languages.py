"""Character n-gram and script features, and Viterbi segmentation of text by language."""

import unicodedata

import numpy as np
import pyarrow as pa

from riskweir.llm.kernels.arrays import lengths_to_offsets

# The main Unicode blocks of each script. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 1

NGRAM_ORDERS = 3
_NGRAM_BITS = 16
N_NGRAMS = 1 << _NGRAM_BITS

# Exclusive upper bound on letter code points.
_END_OF_LETTERS = 0x33480
_SCRIPT_SHIFT = 24

_WORDS_PER_STEP = 1024


def letter_table() -> np.ndarray:
    """Build a letter lookup table indexed by code point.

    Entries for letters and marks pack the script ID into the high bits and the lowercase code point
    into the low bits. All other entries are 0.
    """
    table = np.zeros(_END_OF_LETTERS + 1, np.uint32)
    letters = [
        code for code in range(len(table)) if unicodedata.category(chr(code))[0] in "LM"
    ]
    table[letters] = [ord(chr(code).lower()[0]) for code in letters]
    for script, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            block = table[first : last + 1]
            block[block > 0] |= script << _SCRIPT_SHIFT
    return table


class ScriptRuns:
    """A batch of texts tokenized into words, where a word is a run of same-script letters.

    `ngrams` has one row per n-gram order and one column per letter. Word w spans `lengths[w]`
    letters from `starts[w]` and begins at code point offset `places[w]` in its text. The words of
    text i run from `offsets[i]` to `offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray):
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer(
            f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32
        )
        codes = table.take(code_points, mode="clip")
        positions = np.flatnonzero(codes != 0)
        letters = codes[positions]
        prev_codes = codes[positions - 1]
        next_codes = codes[positions + 1]
        hashes = np.zeros_like(letters)
        self.ngrams = np.empty((NGRAM_ORDERS, len(positions)), np.intp)
        for order, added_codes in enumerate((letters, prev_codes, next_codes)):
            hashes = (hashes + added_codes + 1) * 0x9E3779B1
            self.ngrams[order] = hashes >> (32 - _NGRAM_BITS)
        self.starts = np.flatnonzero(
            (prev_codes == 0) | ((prev_codes ^ letters) >> _SCRIPT_SHIFT != 0)
        )
        self.lengths = np.diff(self.starts, append=len(positions))
        self.scripts = (letters[self.starts] >> _SCRIPT_SHIFT).astype(np.intp)
        text_starts = lengths_to_offsets([len(string) + 1 for string in strings]) + 1
        self.offsets = np.searchsorted(positions[self.starts], text_starts)
        self.places = positions[self.starts] - np.repeat(
            text_starts[:-1], np.diff(self.offsets)
        )


def best_spans(scores: np.ndarray, switch_penalty: float) -> list[tuple[int, int, int]]:
    """Viterbi-decode a (languages, words) score matrix into ordered (language, start, end) spans.

    `entry_scores[l, t]` is the best score of a path in language l at word t, minus l's cumulative
    score up to that word. It is constant while the path stays in one language, so a running maximum
    advances a whole chunk of words at once. Each iteration allows one more switch within the chunk.
    """
    n_languages, n_words = scores.shape
    totals = np.cumsum(scores, axis=1, dtype=np.float64)
    entry_scores = np.zeros((n_languages, n_words + 1))
    for chunk_start in range(0, n_words, _WORDS_PER_STEP):
        chunk_totals = totals[:, chunk_start : chunk_start + _WORDS_PER_STEP]
        chunk = entry_scores[:, chunk_start : chunk_start + _WORDS_PER_STEP + 1]
        chunk[:] = chunk[:, :1]
        while True:
            switch_scores = (
                (chunk[:, :-1] + chunk_totals).max(axis=0)
                - switch_penalty
                - chunk_totals
            )
            if (switch_scores <= chunk[:, 1:]).all():
                break
            np.maximum(
                chunk[:, 1:],
                np.maximum.accumulate(switch_scores, axis=1),
                out=chunk[:, 1:],
            )

    spans, end = [], n_words
    while end:
        language = int((entry_scores[:, end - 1] + totals[:, end - 1]).argmax())
        start = int(
            entry_scores[language].searchsorted(entry_scores[language, end - 1])
        )
        spans.append((language, start, end))
        end = start
    return spans[::-1]
