"""Branches that extend the broadcast context tree with contexts too rare to be stored in it.

A position's stem is its longest context in the tree plus one preceding token. All longer contexts
extend that stem, so they are partitioned into the stem's bucket, and no stem is a hot key. Under
any of these contexts, a token's probability is linear in its probability under the tree node:
`factor * (offset + node_probability)`.
"""

from collections.abc import Iterator

import numpy as np

from riskweir.llm.kernels.arrays import (
    HASH_BASES,
    distinct,
    mix64,
    lengths_to_offsets,
    find_first_indices,
)
from riskweir.llm.kernels.context_tree import (
    EVENT_DTYPE,
    EMPTY_COUNTS,
    TokenPositions,
    ContextTree,
    estimate_probabilities,
    build_events,
    is_frequent,
    longest_suffix_nodes,
    lookup_counts,
    pack_pair,
)

# `owner` is the context ID: the leading bits of its bucket plus its index within that bucket.
# `suffix` is the index of the next shorter context, or -1 for a stem, whose suffix is its `node`.
CONTEXT_DTYPE = np.dtype(
    [("owner", "<u8"), ("hash", "<u8"), ("suffix", "<i4"), ("node", "<u4")]
    + [("total", "<i8"), ("successors", "<i8"), ("gain", "<f8")]
)
SUCCESSOR_DTYPE = np.dtype([("owner", "<u8"), ("token", "<u4"), ("count", "<u4")])

# An event, its count, and its offsets under the owner context (`longer`) and its suffix (`shorter`).
TERM_DTYPE = np.dtype(
    [
        *EVENT_DTYPE.descr,
        ("count", "<u4"),
        ("owner", "<u8"),
        ("longer", "<f8"),
        ("shorter", "<f8"),
    ]
)


def occurrence_dtype(max_depth: int) -> np.dtype:
    """Return the dtype for a token, its history (most recent first) and its tree node's depth."""
    return np.dtype(
        [("history", "<u4", (max_depth,)), ("token", "<u4"), ("depth", "<u2")]
    )


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key against a bitmap of 64-bit words, using the key's low bits as the bit index."""
    bit_indices = keys & (64 * len(bitmap) - 1)
    return (
        bitmap.take((bit_indices >> 6).view(np.int64)) >> (bit_indices & 63) & 1
    ).astype(bool)


def has_stem(
    tree: ContextTree, positions: TokenPositions, bitmap: np.ndarray | None = None
) -> np.ndarray:
    """Return a mask of positions that have a stem, optionally filtered by a stem hash bitmap."""
    depths = tree.depths.take(positions.nodes)
    mask = (positions.history != 0).sum(axis=0, dtype=np.uint16) > depths
    if bitmap is not None:
        mask &= in_bitmap(bitmap, _stem_hashes(positions.history, depths))
    return mask


def occurrences(
    tree: ContextTree, positions: TokenPositions, indices: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Build records for the selected positions. `dtype` must extend `occurrence_dtype`."""
    records = np.empty(len(indices), dtype)
    for column, tokens in zip(records["history"].T, positions.history):
        column[:] = tokens.take(indices)
    records["token"] = positions.tokens.take(indices)
    records["depth"] = tree.depths.take(positions.nodes.take(indices))
    return records


def hash_occurrence_stems(records: np.ndarray) -> np.ndarray:
    """Return the hash of each occurrence's stem."""
    return _stem_hashes(records["history"].T, records["depth"])


def candidates(
    tree: ContextTree,
    records: np.ndarray,
    first_owner: int,
    min_count: int,
    discount: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (contexts, successors, deferred terms) for each level of a bucket.

    Only contexts with at least `min_count` occurrences are included. Each `gain` is the
    leave-one-out log-likelihood gain over the context's suffix. It excludes the deferred terms,
    which need next-token counts for tree nodes that the tree does not store.
    """
    hashes = hash_occurrence_stems(records)
    level_start = 0
    # Index of each occurrence's (context, token) pair at the previous level.
    pair_ids = np.zeros(len(records), np.int32)
    offsets = np.zeros(1)
    factors = np.ones(1)
    suffixes = np.full(1, -1)
    while len(records):
        hashes, context_ids = distinct(hashes)
        totals = np.bincount(context_ids)
        meets_min_count = totals >= min_count
        indices = np.flatnonzero(meets_min_count.take(context_ids))
        if not len(indices):
            return
        records = records.take(indices)
        prev_pair_ids = pair_ids.take(indices)
        context_ids = (np.cumsum(meets_min_count) - 1).take(context_ids.take(indices))
        pairs, pair_ids = distinct(pack_pair(context_ids, records["token"]))
        owners = (pairs >> 32).view(np.int64)
        tokens = pairs.astype(np.uint32)
        counts = np.bincount(pair_ids)
        representatives = _representative_indices(context_ids)

        contexts = np.empty(len(representatives), CONTEXT_DTYPE)
        contexts["owner"] = np.arange(len(contexts), dtype=np.uint64) + (
            first_owner + level_start
        )
        contexts["hash"], contexts["total"] = (
            hashes[meets_min_count],
            totals[meets_min_count],
        )
        contexts["suffix"], contexts["successors"] = suffixes[
            prev_pair_ids[representatives]
        ], np.bincount(owners)
        contexts["node"] = longest_suffix_nodes(
            tree, records.take(representatives)["history"].T
        )
        successors = np.empty(len(pairs), SUCCESSOR_DTYPE)
        successors["owner"] = contexts["owner"].take(owners)
        successors["token"], successors["count"] = tokens, counts

        prev_pair_ids = prev_pair_ids.take(_representative_indices(pair_ids))
        suffix_offsets = offsets.take(prev_pair_ids)
        factors = factors.take(prev_pair_ids)
        backoff_mass = discount * (contexts["successors"].take(owners) - (counts == 1))
        backoff_weights = backoff_mass / (contexts["total"].take(owners) - 1)
        offsets = suffix_offsets + np.maximum(counts - 1 - discount, 0) / (
            backoff_mass * factors
        )
        factors = factors * backoff_weights
        suffixes = owners + level_start

        # For singletons both offsets are equal, so the node's probability cancels out.
        indices = np.flatnonzero(counts > 1)
        terms = build_events(
            tree, contexts["node"].take(owners[indices]), tokens[indices], TERM_DTYPE
        )
        terms["count"], terms["owner"] = counts[indices], successors["owner"][indices]
        terms["longer"], terms["shorter"] = offsets[indices], suffix_offsets[indices]
        gains = counts * np.log(backoff_weights)
        in_tree = is_frequent(tree, terms)
        gains[indices[in_tree]] += compute_gains(
            tree, terms.compress(in_tree), EMPTY_COUNTS, discount
        )
        contexts["gain"] = np.bincount(owners, gains)
        yield contexts, successors, terms.compress(~in_tree)

        level_start += len(contexts)
        indices, records, hashes = _extend_contexts(
            records, contexts["hash"].take(context_ids)
        )
        pair_ids = pair_ids.take(indices)


def compute_gains(
    tree: ContextTree, terms: np.ndarray, count_table: np.ndarray, discount: float
) -> np.ndarray:
    """Return each term's contribution to the log-likelihood gain of its owner context."""
    node_probs, _ = estimate_probabilities(
        tree, terms, count_table, discount, left_out=1
    )
    return terms["count"] * np.log(
        (terms["longer"] + node_probs) / (terms["shorter"] + node_probs)
    )


def retained(contexts: np.ndarray, min_divergence: float) -> np.ndarray:
    """Return the contexts whose mean gain is at least `min_divergence`, plus their suffixes.

    `contexts` must contain all of a bucket's contexts, in order.
    """
    is_retained = np.zeros(len(contexts), bool)
    indices = np.flatnonzero(contexts["gain"] >= min_divergence * contexts["total"])
    while len(indices):
        is_retained[indices] = True
        indices = contexts["suffix"][indices]
        indices = indices[indices >= 0]
    return contexts.compress(is_retained)


def interpolation_coefficients(
    contexts: np.ndarray, successors: np.ndarray, records: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's offset and factor under its longest matching context.

    Occurrences with no matching context get offset 0 and factor 1.
    """
    offsets = np.zeros(len(records))
    factors = np.ones(len(records))
    indices = np.arange(len(records))
    hashes = hash_occurrence_stems(records)
    levels = []
    lookup_keys = []
    while len(records):
        context_ids = find_first_indices(contexts["hash"], hashes)
        hits = np.flatnonzero(context_ids >= 0)
        indices = indices.take(hits)
        records = records.take(hits)
        context_ids = context_ids.take(hits)
        levels.append((indices, context_ids))
        lookup_keys.append(
            pack_pair(contexts["owner"].take(context_ids), records["token"])
        )
        extended_indices, records, hashes = _extend_contexts(records, hashes.take(hits))
        indices = indices.take(extended_indices)
    keys = pack_pair(successors["owner"], successors["token"])
    counts = lookup_counts(keys, successors["count"], np.concatenate(lookup_keys))
    for (indices, context_ids), start in zip(
        levels, lengths_to_offsets([*map(len, lookup_keys)])
    ):
        weights = (
            factors.take(indices) * discount * contexts["successors"].take(context_ids)
        )
        offsets[indices] += (
            np.maximum(counts[start : start + len(indices)] - discount, 0) / weights
        )
        factors[indices] = weights / contexts["total"].take(context_ids)
    return offsets, factors


def _stem_hashes(history: np.ndarray, depths: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(depths), np.uint64)
    for lag, tokens in enumerate(history):
        hashes += tokens * (depths >= lag)
        hashes *= HASH_BASES[0]
        hashes ^= hashes >> 32
    return hashes


def _extend_contexts(
    records: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each occurrence's context by one preceding token, where one is available.

    Returns the extended occurrences' indices, records with updated depths, and new context hashes.
    """
    indices = np.flatnonzero(records["depth"] + 1 < records["history"].shape[1])
    prev_tokens = records["history"][indices, records["depth"][indices] + 1]
    indices = indices.compress(prev_tokens != 0)
    prev_tokens = prev_tokens.compress(prev_tokens != 0)
    records = records.take(indices)
    records["depth"] += 1
    return indices, records, mix64(hashes.take(indices) + prev_tokens)


def _representative_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each ID. IDs must start at 0 and have no gaps."""
    representatives = np.empty(ids.max() + 1, np.intp)
    representatives[ids] = np.arange(len(ids))
    return representatives
