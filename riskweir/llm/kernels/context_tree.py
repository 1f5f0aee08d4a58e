"""Context tree of a corpus's frequent n-grams, with probabilities smoothed along suffix links.

Token IDs start at 1 in descending frequency order, so a frequent token's ID is also its node ID.
An event is a (context, token) pair. Events are bucketed by their shortest infrequent suffix with a
non-empty context. This co-locates all counts that an event needs for smoothing but the tree does
not store, and avoids shuffling on hot keys.
"""

from typing import NamedTuple

import numpy as np

from riskweir.llm.kernels.arrays import mix64, find_first_indices, run_starts

ROOT = 0

# `known` is the length of the longest context for which the tree stores the token's count.
EVENT_DTYPE = np.dtype([("context", "<u4"), ("token", "<u4"), ("known", "<u2")])
COUNT_DTYPE = np.dtype([*EVENT_DTYPE.descr, ("count", "<i8")])
EMPTY_COUNTS = np.empty(0, COUNT_DTYPE)


class ContextTree(NamedTuple):
    """Tree with one node per frequent n-gram. Node 0, the root, is the empty n-gram.

    `keys` packs (prefix node, last token) and `stems` packs (suffix node, first token).
    Row i of `endings` maps each node to its suffix of length i + 1, or to the root if too short.
    `successors` counts each node's distinct next tokens. `in_use` flags nodes used as contexts.

    Token IDs up to `last_frequent` are nodes, and those up to `last_common` can appear in a context.
    Unigram counts are run-length encoded: IDs in `[steps[i], steps[i + 1])` have `step_counts[i]`.
    """

    keys: np.ndarray
    stems: np.ndarray
    endings: np.ndarray
    depths: np.ndarray
    counts: np.ndarray
    successors: np.ndarray
    in_use: np.ndarray
    steps: np.ndarray
    step_counts: np.ndarray
    last_frequent: int
    last_common: int
    end: int

    @property
    def suffixes(self) -> np.ndarray:
        """Each node's suffix link: the node for its n-gram without the first token."""
        return (self.stems >> 32).astype(np.uint32)


def pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit integers into 64-bit keys."""
    pairs = high.astype(np.uint64)
    pairs <<= 32
    pairs |= low.astype(np.uint32, copy=False)
    return pairs


def build_unigram_tree(
    steps: np.ndarray,
    step_counts: np.ndarray,
    end_token: int,
    min_node_count: int,
    min_context_count: int,
) -> ContextTree:
    """Build a tree of the root and all tokens that occur at least `min_node_count` times."""
    last_frequent, last_common = (
        int(steps[1 + np.count_nonzero(step_counts >= cutoff)]) - 1
        for cutoff in (min_node_count, min_context_count)
    )
    nodes = np.arange(last_frequent + 1, dtype=np.uint32)
    counts = step_counts[np.searchsorted(steps, nodes, "right") - 1]
    successors = np.zeros_like(counts)
    counts[ROOT], successors[ROOT] = np.diff(steps) @ step_counts[:-1], steps[-1] - 1
    keys = nodes.astype(np.uint64)
    depths = np.sign(nodes).astype(np.uint16)
    columns = (
        keys,
        keys,
        nodes[None],
        depths,
        counts,
        successors,
        np.ones(len(nodes), bool),
    )
    return ContextTree(
        *columns, steps, step_counts, last_frequent, last_common, end_token
    )


def add_level(
    tree: ContextTree, contexts: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> ContextTree:
    """Return the tree with the given frequent events added as children of its deepest nodes."""
    if not len(contexts):
        return tree
    n_old, n_new = len(tree.keys), len(contexts)
    suffixes = find_first_indices(tree.keys, pack_pair(tree.suffixes[contexts], tokens))
    suffix_nodes = np.pad(
        np.hstack((tree.endings, tree.endings[:, suffixes])), ((0, 1), (0, 0))
    )
    suffix_nodes[-1, n_old:] = np.arange(n_old, n_old + n_new)
    return tree._replace(
        keys=np.append(tree.keys, pack_pair(contexts, tokens)),
        stems=np.append(tree.stems, pack_pair(suffixes, tree.stems[contexts])),
        endings=np.ascontiguousarray(suffix_nodes),
        depths=np.append(tree.depths, tree.depths[contexts] + 1),
        counts=np.append(tree.counts, counts),
        successors=np.pad(tree.successors, (0, n_new)),
        in_use=np.ones(n_old + n_new, bool),
    )


def longest_suffix_nodes(tree: ContextTree, history: np.ndarray) -> np.ndarray:
    """Return the node matching the longest suffix of each history.

    Row i of `history` holds the tokens at lag i + 1, or 0 for padding.
    """
    if not len(history):
        return np.zeros(history.shape[1], np.uint32)
    nodes = history[0] * (history[0] <= tree.last_frequent)
    indices = np.flatnonzero(nodes != ROOT)
    for depth, tokens in enumerate(history[1:], 2):
        indices = indices.compress(tokens.take(indices) - 1 < tree.last_frequent)
        hits, matched_nodes = _find_nodes(
            tree,
            tree.stems,
            depth,
            pack_pair(nodes.take(indices), tokens.take(indices)),
        )
        indices = indices.take(hits)
        nodes[indices] = matched_nodes
    return nodes


def longest_active_contexts(tree: ContextTree) -> np.ndarray:
    """Return each node's longest suffix that is in use as a context."""
    nodes = np.zeros(len(tree.keys), np.uint32)
    for suffix_nodes in tree.endings:
        nodes = np.where(
            tree.in_use[suffix_nodes] & (suffix_nodes != ROOT), suffix_nodes, nodes
        )
    return nodes


class TokenPositions:
    """One shard of the token positions in a batch of complete texts, with their histories.

    Positions are sharded by the preceding token's low bits, so `n_shards` must be a power of two.
    Each text starts after an end token. A history stops at that end token, or just before a token
    too rare to appear in any context.
    """

    def __init__(
        self,
        tree: ContextTree,
        tokens: np.ndarray,
        depth: int,
        shard: int = 0,
        n_shards: int = 1,
    ):
        self.at = np.flatnonzero(np.roll(tokens, 1) & (n_shards - 1) == shard)
        self.tokens = tokens.take(self.at)
        self.history = np.empty((depth, len(self.at)), np.uint32)
        can_extend = True
        for lag, row in enumerate(self.history, 1):
            prev_tokens = np.roll(tokens, lag).take(self.at)
            np.multiply(
                prev_tokens, can_extend & (prev_tokens <= tree.last_common), out=row
            )
            can_extend = (row != 0) & (row != tree.end)
        self.nodes = longest_suffix_nodes(tree, self.history)


def build_events(
    tree: ContextTree, contexts: np.ndarray, tokens: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Build event records, filling the `EVENT_DTYPE` fields and leaving any others uninitialized."""
    known_depths = np.zeros(len(tokens), np.uint16)
    indices = np.flatnonzero((tokens <= tree.last_frequent) & (contexts != ROOT))
    for depth, suffix_nodes in enumerate(tree.endings[:-1], 1):
        keys = pack_pair(
            suffix_nodes.take(contexts.take(indices)), tokens.take(indices)
        )
        indices = indices.take(_find_nodes(tree, tree.keys, depth + 1, keys)[0])
        known_depths[indices] = depth
    events = np.empty(len(tokens), dtype)
    events["context"], events["token"], events["known"] = contexts, tokens, known_depths
    return events


def is_frequent(tree: ContextTree, events: np.ndarray) -> np.ndarray:
    """Return a mask of the events whose counts are all stored in the tree."""
    return events["known"] == tree.depths.take(events["context"])


def event_hashes(tree: ContextTree, events: np.ndarray) -> np.ndarray:
    """Hash each event's shortest suffix whose count is not stored in the tree."""
    flat_indices = events["known"].astype(np.intp) * len(tree.keys) + events["context"]
    return mix64(pack_pair(tree.endings.take(flat_indices), events["token"]))


def aggregate_counts(counts: np.ndarray) -> np.ndarray:
    """Sum counts into one `COUNT_DTYPE` record per event, sorted by (context, token)."""
    keys = pack_pair(counts["context"], counts["token"])
    order = np.argsort(keys)
    group_starts = run_starts(keys.take(order))
    totals = counts.take(order.take(group_starts))
    totals["count"] = np.add.reduceat(counts["count"].take(order), group_starts)
    return totals


def lookup_counts(
    keys: np.ndarray, counts: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Return the count for each lookup key, or 0 if the key is missing."""
    return np.append(counts, 0).take(
        find_first_indices(keys, lookup_keys) if len(lookup_keys) else []
    )


def estimate_probabilities(
    tree: ContextTree,
    events: np.ndarray,
    count_table: np.ndarray,
    discount: float,
    left_out: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's probability under its context and under the next shorter context.

    Uses interpolated absolute discounting, with add-one smoothing at the root. `count_table` holds
    the counts not stored in the tree. Set `left_out=1` for leave-one-out estimates, which exclude
    one occurrence of the event being scored.
    """
    contexts, tokens, known_depths = (
        np.ascontiguousarray(events[name]) for name in EVENT_DTYPE.names
    )
    probabilities = add_one_probabilities(
        tree, token_counts(tree, tokens) - left_out, left_out
    )
    suffix_probs = probabilities.copy()
    depths = tree.depths.take(contexts)
    table_depths = tree.depths.take(count_table["context"])
    for depth, suffix_nodes in enumerate(tree.endings[: depths.max(initial=0)], 1):
        indices = np.flatnonzero(depths >= depth)
        nodes = suffix_nodes.take(contexts.take(indices))
        keys = pack_pair(nodes, tokens.take(indices))
        frequent = known_depths.take(indices) >= depth
        in_tree = np.flatnonzero(frequent)
        in_table = np.flatnonzero(~frequent)
        level = count_table.compress(table_depths == depth)
        counts = np.empty(len(indices))
        level_keys = pack_pair(level["context"], level["token"])
        counts[in_tree] = tree.counts[
            _find_nodes(tree, tree.keys, depth + 1, keys.take(in_tree))[1]
        ]
        counts[in_table] = lookup_counts(
            level_keys, level["count"], keys.take(in_table)
        )
        counts -= left_out
        backoff_mass = discount * (
            tree.successors.take(nodes) - left_out * (counts == 0)
        )
        suffix_probs[indices] = lower_order_probs = probabilities.take(indices)
        mass = np.maximum(counts - discount, 0) + backoff_mass * lower_order_probs
        probabilities[indices] = mass / (tree.counts.take(nodes) - left_out)
    return probabilities, suffix_probs


def token_counts(tree: ContextTree, tokens: np.ndarray) -> np.ndarray:
    """Return each token's count in the training data. ID 0 is the unknown token."""
    counts = tree.counts.take(np.minimum(tokens, tree.last_frequent))
    rare_indices = np.flatnonzero((tokens > tree.last_frequent) | (tokens == 0))
    counts[rare_indices] = tree.step_counts[
        np.searchsorted(tree.steps, tokens.take(rare_indices), "right") - 1
    ]
    return counts


def add_one_probabilities(
    tree: ContextTree, counts: np.ndarray, left_out: int = 0
) -> np.ndarray:
    """Return add-one smoothed unigram probabilities. Unknown tokens share one vocabulary entry."""
    return (counts + 1) / (tree.counts[ROOT] - left_out + tree.successors[ROOT] + 1)


def _find_nodes(
    tree: ContextTree, keys: np.ndarray, depth: int, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the lookup keys that match a node at `depth`, and the matched nodes."""
    start, end = np.searchsorted(
        tree.depths, np.array([depth, depth + 1], tree.depths.dtype)
    )
    indices = find_first_indices(keys[start:end], lookup_keys)
    hits = np.flatnonzero(indices >= 0)
    return hits, indices.take(hits) + start
