"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

END_TOKEN = None


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    content = (text or "").encode()
    return [word.decode() for word in (content.lower() if lower else content).split()]


def sliding_windows(tokens: Sequence, width: int) -> list:
    return [tokens[i : i + width] for i in range(len(tokens) - width + 1)]


def spans(positions: set[int]) -> list[dict]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs]


def find_duplicate_byte_offsets(
    texts: Sequence[str | None], width: int
) -> list[set[int]]:
    windows_by_doc = [sliding_windows((text or "").encode(), width) for text in texts]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(width)
        }
        for windows in windows_by_doc
    ]


def find_duplicate_word_positions(
    texts: Sequence[str | None], width: int
) -> list[set[int]]:
    seen = set()
    positions_by_doc = [set() for _ in texts]
    for text, positions in zip(texts, positions_by_doc):
        for start, window in enumerate(sliding_windows(tuple(tokenize(text)), width)):
            if window in seen:
                positions.update(range(start, start + width))
            seen.add(window)
    return positions_by_doc


def shingles(text: str | None) -> set[tuple]:
    tokens = tuple(tokenize(text, lower=True))
    return set(sliding_windows(tokens, min(len(tokens), 5))) - {()}


def components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def near_duplicate_groups(
    texts: Sequence[str | None], threshold: Fraction
) -> list[int]:
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    return list(components(range(len(texts)), edges).values())


def local_alignment_score(item: Sequence, passage: Sequence) -> int:
    scores = defaultdict(int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i - 1, j - 1] + (2 if a == b else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return max(scores.values(), default=0)


def split_host_and_path(url: str | None) -> tuple[str, str]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path


class SuffixTree:
    """Reference suffix tree language model that stores next-token counts for each context."""

    def __init__(self, texts, depth, min_share, min_divergence, discount):
        self.depth = depth
        self.discount = discount
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        min_count = max(math.ceil(min_share * self.after[()].total()), 2)
        frequent = [
            context
            for context in self.after
            if context and self.after[context].total() >= min_count
        ]
        selected = [
            context
            for context in frequent
            if self.divergence(context) >= min_divergence
        ]
        self.contexts = {()} | {
            context[start:] for context in selected for start in range(len(context))
        }

    def events(self, text):
        tokens = (END_TOKEN, *tokenize(text, lower=True), END_TOKEN)
        return [
            (tokens[max(i - self.depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token, n_held_out=0):
        counts = self.after[context] - Counter({token: n_held_out})
        if not context:
            return (counts[token] + 1) / (counts.total() + len(self.after[()]) + 1)
        backoff = (
            self.discount
            * len(counts)
            * self.probability(context[1:], token, n_held_out)
        )
        return (max(counts[token] - self.discount, 0) + backoff) / counts.total()

    def divergence(self, context):
        gains = (
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.after[context].items()
        )
        return sum(gains) / self.after[context].total()

    def scores(self, text):
        unigram_score = context_score = 0
        for history, token in self.events(text):
            while history not in self.contexts:
                history = history[1:]
            unigram_score += math.log10(self.probability((), token))
            context_score += math.log10(self.probability(history, token))
        return unigram_score, context_score
