"""Process the parts of a suffix tree that grow with the corpus: rare events and rare contexts.

Both are counted, tested and looked up per bucket. Contexts are bucketed by stem and events by their
shortest rare suffix. During scoring, a bounded-size bitmap filters out most positions without a
rare context before the stem lookup. The filter has no false negatives.

All contexts of a position end in the same token, so the positions and both tables can be
partitioned by that token into independent passes (`turns`). Only one pass's shuffle data is on disk
at a time.
"""

from collections.abc import Callable
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, shiftright

from riskweir.llm.corpus import ScratchSpace, keep
from riskweir.llm.kernels import branches, context_tree
from riskweir.llm.kernels.arrays import distinct, mix64
from riskweir.llm.kernels.branches import CONTEXT_DTYPE, SUCCESSOR_DTYPE, TERM_DTYPE
from riskweir.llm.kernels.context_tree import (
    COUNT_DTYPE,
    EVENT_DTYPE,
    EMPTY_COUNTS,
    TokenPositions,
    ContextTree,
    estimate_probabilities,
    build_events,
)
from riskweir.llm.kernels.text import rebatch_by_size
from riskweir.llm.parcels import (
    Batches,
    Chunks,
    Parcels,
    Route,
    Router,
    to_records,
    concat_records,
)
from riskweir.llm.vocabulary import unpack_token_ids
from riskweir.operators.frames import union_all

# Caps a broadcast bitmap at 16 MB.
MAX_BITMAP_BITS = 27

# A corpus with rare contexts is processed in 2**_TURN_BITS passes.
_TURN_BITS = 1

# Order matters: a bucket must receive its lookup tables before the records that probe them.
_COUNTS, _CONTEXTS, _SUCCESSORS = range(3)
_OCCURRENCES, _TERMS, _NODE_GAINS, _CONTEXT_GAINS = range(3, 7)
_QUESTIONS, _EVENTS, _LINES, _SCORES = range(7, 11)

_SUM_DTYPE = np.dtype([("owner", "<u8"), ("value", "<f8")])
_TEXT_EVENT_DTYPE = np.dtype([*EVENT_DTYPE.descr, ("owner", "<u8")])
_INTERPOLATION_DTYPE = np.dtype([*_TEXT_EVENT_DTYPE.descr, ("offset", "<f8")])


class FitSettings(NamedTuple):
    """Hyperparameters for fitting a tree. `min_count` is None if all candidates are frequent."""

    max_depth: int
    min_count: int | None
    min_divergence: float
    discount: float


class RareContexts(NamedTuple):
    """Parcels of the retained contexts and their successors, plus a bitmap of their stems."""

    table: DataFrame
    stems: np.ndarray


class _TaskKernels:
    """Executor-side functions that process a partition of tokenized texts or a bucket."""

    def __init__(
        self,
        get_tree: Callable[[], ContextTree],
        parcels: Parcels,
        settings: FitSettings,
    ):
        self._tree, self._settings = get_tree, settings
        self._occurrence = branches.occurrence_dtype(settings.max_depth)
        self._question = np.dtype([*self._occurrence.descr, ("owner", "<u8")])
        pass_bits = _TURN_BITS if settings.min_count else 0
        self.turns = 2**pass_bits
        self.router = Router(
            parcels, _routes(get_tree, pass_bits, self._occurrence, self._question)
        )

    def deepest_events(self, batches: Batches) -> Chunks:
        """Yield per-batch counts of the tokens that follow each of the tree's deepest nodes."""
        tree = self._tree()
        depth = len(tree.endings)
        for batch in rebatch_by_size(batches):
            positions = TokenPositions(tree, unpack_token_ids(batch["text"])[0], depth)
            idx = np.flatnonzero(tree.depths.take(positions.nodes) == depth)
            keys = context_tree.pack_pair(
                positions.nodes.take(idx), positions.tokens.take(idx)
            )
            keys, counts = np.unique(keys, return_counts=True)
            events = build_events(
                tree, (keys >> 32).view(np.int64), keys.astype(np.uint32), COUNT_DTYPE
            )
            events["count"] = counts
            yield _COUNTS, events

    def totals(self, bucket: Chunks) -> Chunks:
        """Aggregate partial counts into one total per event."""
        totals = EMPTY_COUNTS
        for _, events in bucket:
            totals = context_tree.aggregate_counts(concat_records(totals, events))
        yield _COUNTS, totals

    def occurrences(self, pass_index: int, batches: Batches) -> Chunks:
        """Yield the positions whose history extends beyond their longest context in the tree."""
        for batch in rebatch_by_size(batches):
            tree, (positions, _) = self._tree(), self._positions(batch, pass_index)
            idx = np.flatnonzero(branches.has_stem(tree, positions))
            yield _OCCURRENCES, branches.occurrences(
                tree, positions, idx, self._occurrence
            )

    def candidates(self, bucket: Chunks) -> Chunks:
        """Yield rare contexts that meet `min_count`, their successors and unresolved gain terms."""
        records = concat_records(*(records for _, records in bucket))
        first_owner = self.router.first_key(_OCCURRENCES, records)
        fit_params = self._settings.min_count, self._settings.discount
        for level in branches.candidates(
            self._tree(), records, first_owner, *fit_params
        ):
            yield from zip((_CONTEXTS, _SUCCESSORS, _TERMS), level)

    def gains(self, bucket: Chunks) -> Chunks:
        """Compute each context's log-likelihood gain over its suffix from a bucket's events."""
        tree = self._tree()
        counts = EMPTY_COUNTS
        discount = self._settings.discount
        for kind, records in bucket:
            if kind == _COUNTS:
                counts = concat_records(counts, records)
            else:
                gains = branches.compute_gains(tree, records, counts, discount)
                yield _CONTEXT_GAINS, to_records(_SUM_DTYPE, records["owner"], gains)
        probs, suffix_probs = estimate_probabilities(
            tree, counts, counts, discount, left_out=1
        )
        yield _NODE_GAINS, _sum_by_owner(
            counts["context"], counts["count"] * np.log(probs / suffix_probs)
        )

    def retained(self, bucket: Chunks) -> Chunks:
        """Add the resolved gains, then yield candidates that diverge enough and their suffixes."""
        contexts = np.empty(0, CONTEXT_DTYPE)
        for kind, records in bucket:
            if kind == _CONTEXTS:
                contexts = concat_records(contexts, records)
                contexts = contexts.take(np.argsort(contexts["owner"]))
            else:
                context_idx = records["owner"].astype(np.uint32)
                contexts["gain"] += np.bincount(
                    context_idx, records["value"], len(contexts)
                )
        yield _CONTEXTS, branches.retained(contexts, self._settings.min_divergence)

    def tree_events(
        self, stem_bitmap: Broadcast | None, pass_index: int, batches: Batches
    ) -> Chunks:
        """Process the positions known to have no rare context.

        Frequent events are scored directly from the tree. The rest are emitted for a count lookup.
        """
        tree = self._tree()
        contexts = context_tree.longest_active_contexts(tree)
        for batch in rebatch_by_size(batches):
            positions, text_keys = self._positions(batch, pass_index)
            idx = np.arange(len(text_keys))
            if stem_bitmap:
                idx = np.flatnonzero(
                    ~branches.has_stem(tree, positions, stem_bitmap.value)
                )
            nodes = contexts.take(positions.nodes.take(idx))
            events = build_events(
                tree, nodes, positions.tokens.take(idx), _TEXT_EVENT_DTYPE
            )
            events["owner"] = text_keys.take(idx)
            is_frequent = context_tree.is_frequent(tree, events)
            yield _EVENTS, events.compress(~is_frequent)
            events = events.compress(is_frequent)
            yield _SCORES, _sum_by_owner(
                events["owner"], self._logs(events, EMPTY_COUNTS)
            )

    def questions(
        self, stem_bitmap: Broadcast, pass_index: int, batches: Batches
    ) -> Chunks:
        """Yield lookup requests for the positions that may have a rare context."""
        for batch in rebatch_by_size(batches):
            tree, (positions, text_keys) = self._tree(), self._positions(
                batch, pass_index
            )
            idx = np.flatnonzero(branches.has_stem(tree, positions, stem_bitmap.value))
            lookups = branches.occurrences(tree, positions, idx, self._question)
            lookups["owner"] = text_keys.take(idx)
            yield _QUESTIONS, lookups

    def answers(self, bucket: Chunks) -> Chunks:
        """Resolve each lookup request to an interpolation factor and offset.

        The factor is scored here. The remaining term is scored where the node's counts are
        available: here for frequent events, and in the event's bucket otherwise.
        """
        tree = self._tree()
        discount = self._settings.discount
        tables = {
            _CONTEXTS: np.empty(0, CONTEXT_DTYPE),
            _SUCCESSORS: np.empty(0, SUCCESSOR_DTYPE),
        }
        for kind, records in bucket:
            if kind in tables:
                tables[kind] = concat_records(tables[kind], records)
                continue
            nodes = context_tree.longest_suffix_nodes(tree, records["history"].T)
            nodes = context_tree.longest_active_contexts(tree).take(nodes)
            events = build_events(
                tree,
                nodes,
                np.ascontiguousarray(records["token"]),
                _INTERPOLATION_DTYPE,
            )
            events["offset"], factors = branches.interpolation_coefficients(
                *tables.values(), records, discount
            )
            events["owner"], scores = records["owner"], np.log10(factors)
            is_frequent = context_tree.is_frequent(tree, events)
            scores[np.flatnonzero(is_frequent)] += self._logs(
                events.compress(is_frequent), EMPTY_COUNTS
            )
            yield _LINES, events.compress(~is_frequent)
            yield _SCORES, to_records(_SUM_DTYPE, events["owner"], scores)

    def scores(self, bucket: Chunks) -> Chunks:
        """Compute partial scores from a bucket's counts, passing existing scores through."""
        counts = EMPTY_COUNTS
        for kind, records in bucket:
            if kind == _COUNTS:
                counts = concat_records(counts, records)
            elif kind == _SCORES:
                yield _SCORES, records
            else:
                yield _SCORES, to_records(
                    _SUM_DTYPE, records["owner"], self._logs(records, counts)
                )

    def _positions(
        self, batch: pa.RecordBatch, pass_index: int
    ) -> tuple[TokenPositions, np.ndarray]:
        """Return the token positions for one pass and the text key of each position."""
        tokens, offsets = unpack_token_ids(batch["text"])
        positions = TokenPositions(
            self._tree(), tokens, self._settings.max_depth, pass_index, self.turns
        )
        lengths = np.diff(np.searchsorted(positions.at, offsets))
        return positions, np.repeat(batch["key"].to_numpy().view(np.uint64), lengths)

    def _logs(self, events: np.ndarray, counts: np.ndarray) -> np.ndarray:
        probs, _ = estimate_probabilities(
            self._tree(), events, counts, self._settings.discount
        )
        if events.dtype == _INTERPOLATION_DTYPE:
            probs += events["offset"]
        return np.log10(probs)


class RareContextProcessor:
    """Counts, tests and scores events and contexts not held in the tree. Texts are token IDs."""

    def __init__(
        self,
        get_tree: Callable[[], ContextTree],
        parcels: Parcels,
        settings: FitSettings,
    ):
        self._tree, self._settings = get_tree, settings
        self._steps = _TaskKernels(get_tree, parcels, settings)
        self._router = self._steps.router

    def count_events(self, texts: DataFrame) -> DataFrame:
        """Count the tokens that follow each of the tree's deepest nodes, returning parcels."""
        partial_counts = self._router.send(texts, self._steps.deepest_events)
        return self._router.relay(partial_counts, self._steps.totals)

    def grown_tree(self, counts: DataFrame, min_frequency: int) -> ContextTree:
        """Return the tree with its deepest nodes' successor counts and a new frequent level."""
        router, get_tree = self._router, self._tree

        def summarize_counts(batches: Batches) -> Batches:
            # Token 0 never occurs in training, so it is a sentinel for rows of successor counts.
            successors = np.zeros(len(get_tree().keys), np.int64)
            for events in router.read(_COUNTS, batches):
                successors += np.bincount(events["context"], minlength=len(successors))
                events = events.compress(events["count"] >= min_frequency)
                yield pa.record_batch(
                    {name: events[name].astype(np.int64) for name in names}
                )
            nodes = np.flatnonzero(successors)
            yield pa.record_batch(
                [nodes, np.zeros_like(nodes), successors[nodes]], names
            )

        tree = get_tree()
        names = ["context", "token", "count"]
        rows = counts.mapInArrow(
            summarize_counts, "context long, token long, count long"
        )
        rows = rows.groupBy("context", "token").sum("count").toArrow()
        rows = rows.sort_by([("context", "ascending"), ("token", "ascending")])
        contexts, tokens, values = columns = np.array(
            [col.to_numpy() for col in rows.columns]
        )
        successors = tree.successors.copy()
        successors[contexts[tokens == 0]] = values[tokens == 0]
        return context_tree.add_level(
            tree._replace(successors=successors), *columns[:, tokens != 0]
        )

    def test(
        self, texts: DataFrame, counts: DataFrame
    ) -> tuple[np.ndarray, RareContexts | None]:
        """Run the divergence test on the tree's nodes and their rare branches.

        Return a mask of the nodes that pass or have a passing branch, and those branches.
        """
        tree = self._tree()
        kernels = self._steps
        router = self._router
        tables = []
        gains = np.zeros(len(tree.keys))
        for pass_index in range(kernels.turns):
            with ScratchSpace() as scratch:
                gain_inputs = self._in_turn(counts, pass_index)
                if self._settings.min_count:
                    occurrences = router.send(
                        texts, partial(kernels.occurrences, pass_index)
                    )
                    candidates = scratch.store(
                        router.relay(occurrences, kernels.candidates), "branches"
                    )
                    gain_inputs = gain_inputs.union(_filter_by_kind(candidates, _TERMS))
                gain_parcels = scratch.store(
                    router.relay(gain_inputs, kernels.gains), "gains"
                )
                gains += self._node_gains(gain_parcels)
                if self._settings.min_count:
                    test_inputs = _filter_by_kind(candidates, _CONTEXTS).union(
                        _filter_by_kind(gain_parcels, _CONTEXT_GAINS)
                    )
                    retained = router.relay(test_inputs, kernels.retained)
                    tables.append(
                        keep(
                            retained.union(_filter_by_kind(candidates, _SUCCESSORS)),
                            "rare-contexts",
                        )
                    )
        passed = (tree.successors > 0) & (
            gains >= self._settings.min_divergence * tree.counts
        )
        if not tables:
            return passed, None
        with ScratchSpace() as scratch:
            stems = scratch.store(self._stems(union_all(tables)), "stems")
            passed[stems.select("node").distinct().toArrow()["node"].to_numpy()] = True
            return passed, RareContexts(union_all(tables), _build_bitmap(stems))

    def in_contexts(self, counts: DataFrame) -> DataFrame:
        """Filter event counts to those whose context node is in use."""
        router, get_tree = self._router, self._tree

        def drop_unused(batches: Batches) -> Chunks:
            for events in router.read(_COUNTS, batches):
                yield _COUNTS, events.compress(
                    get_tree().in_use.take(events["context"])
                )

        return router.send(counts, drop_unused)

    def scores(
        self,
        texts: DataFrame,
        counts: DataFrame,
        rare_contexts: RareContexts | None,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Return (`key`, `score`) rows whose scores sum to each text's log10 probability."""

        def sum_scores(bucket: Chunks) -> Batches:
            sums = np.empty(0, _SUM_DTYPE)
            for _, records in bucket:
                sums = _merge_sums(concat_records(sums, records))
            yield pa.record_batch(
                {"key": sums["owner"].view(np.int64), "score": sums["value"]}
            )

        kernels = self._steps
        router = self._router
        pass_scores = []
        stem_bitmap = rare_contexts and texts.sparkSession.sparkContext.broadcast(
            rare_contexts.stems
        )
        for pass_index in range(kernels.turns):
            score_inputs = router.send(
                texts, partial(kernels.tree_events, stem_bitmap, pass_index)
            )
            if rare_contexts:
                lookups = router.send(
                    texts, partial(kernels.questions, stem_bitmap, pass_index)
                )
                lookups = lookups.union(self._in_turn(rare_contexts.table, pass_index))
                score_inputs = score_inputs.union(
                    router.relay(lookups, kernels.answers)
                )
            scores = router.relay(
                score_inputs.union(self._in_turn(counts, pass_index)), kernels.scores
            )
            scores = router.per_bucket(scores, sum_scores, "key long, score double")
            pass_scores.append(scratch.store(scores, "scores"))
        return union_all(pass_scores)

    def _in_turn(self, parcels: DataFrame, pass_index: int) -> DataFrame:
        return parcels.filter(self._router.in_part(pass_index, self._steps.turns))

    def _node_gains(self, gain_parcels: DataFrame) -> np.ndarray:
        router = self._router
        n_nodes = len(self._tree().keys)

        def sum_gains(batches: Batches) -> Batches:
            totals = np.zeros(n_nodes)
            for sums in router.read(_NODE_GAINS, batches):
                totals += np.bincount(sums["owner"].view("i8"), sums["value"], n_nodes)
            nodes = np.flatnonzero(totals)
            yield pa.record_batch({"node": nodes, "gain": totals[nodes]})

        gains = _filter_by_kind(gain_parcels, _NODE_GAINS).mapInArrow(
            sum_gains, "node long, gain double"
        )
        gains = gains.groupBy("node").sum("gain").toArrow()
        return np.bincount(*(column.to_numpy() for column in gains.columns), n_nodes)

    def _stems(self, table: DataFrame) -> DataFrame:
        router = self._router

        def extract_stems(batches: Batches) -> Batches:
            for contexts in router.read(_CONTEXTS, batches):
                stems = contexts.compress(contexts["suffix"] < 0)
                columns = stems["hash"].view(np.int64), stems["node"].astype(np.int64)
                yield pa.record_batch([*columns], ["key", "node"])

        return _filter_by_kind(table, _CONTEXTS).mapInArrow(
            extract_stems, "key long, node long"
        )


def _routes(
    get_tree: Callable[[], ContextTree],
    pass_bits: int,
    occurrence_dtype: np.dtype,
    lookup_dtype: np.dtype,
) -> dict[int, Route]:
    def add_pass_prefix(hashes: np.ndarray, last_tokens: np.ndarray) -> np.ndarray:
        pass_index = (last_tokens & (2**pass_bits - 1)).astype(np.uint64)
        return hashes >> pass_bits | pass_index << (64 - pass_bits)

    def key_by_suffix(events: np.ndarray) -> np.ndarray:
        tree = get_tree()
        last_tokens = tree.endings[0].take(events["context"])
        return add_pass_prefix(context_tree.event_hashes(tree, events), last_tokens)

    def key_by_stem(records: np.ndarray) -> np.ndarray:
        return add_pass_prefix(
            branches.hash_occurrence_stems(records), records["history"][:, 0]
        )

    key_by_owner = itemgetter("owner")
    return {
        _COUNTS: Route(COUNT_DTYPE, key_by_suffix),
        _CONTEXTS: Route(CONTEXT_DTYPE, key_by_owner),
        _SUCCESSORS: Route(SUCCESSOR_DTYPE, key_by_owner),
        _OCCURRENCES: Route(occurrence_dtype, key_by_stem),
        _TERMS: Route(TERM_DTYPE, key_by_suffix),
        # Node gains all map to bucket 0. They are shuffled as rows keyed by node, never as parcels.
        _NODE_GAINS: Route(_SUM_DTYPE, key_by_owner, _merge_sums),
        _CONTEXT_GAINS: Route(_SUM_DTYPE, key_by_owner, _merge_sums),
        _QUESTIONS: Route(lookup_dtype, key_by_stem),
        _EVENTS: Route(_TEXT_EVENT_DTYPE, key_by_suffix),
        _LINES: Route(_INTERPOLATION_DTYPE, key_by_suffix),
        _SCORES: Route(_SUM_DTYPE, lambda sums: mix64(sums["owner"]), _merge_sums),
    }


def _filter_by_kind(parcels: DataFrame, kind: int) -> DataFrame:
    return parcels.filter(F.col("kind") == kind)


def _sum_by_owner(owners: np.ndarray, values: np.ndarray) -> np.ndarray:
    owners, inverse = distinct(owners)
    return to_records(_SUM_DTYPE, owners, np.bincount(inverse, values))


def _merge_sums(sums: np.ndarray) -> np.ndarray:
    return _sum_by_owner(sums["owner"], sums["value"])


def _build_bitmap(df: DataFrame) -> np.ndarray:
    """Build a bitmap of `key` values for `branches.in_bitmap`, with possible false positives."""
    bits = min((df.count() | 64).bit_length() + 5, MAX_BITMAP_BITS)
    bit_positions = df.select(pmod("key", lit(1 << bits)).cast("int").alias("place"))
    words = bit_positions.groupBy(shiftright("place", 6))
    words = words.agg(expr("bit_or(shiftleft(1L, place & 63))")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return bitmap.view(np.uint64)
