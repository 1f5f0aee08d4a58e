"""Group near duplicates with bottom-k MinHash sketches.

One hash function orders all shingles, and a document's sketch is its k smallest values. Documents
that stand in the inverted list of the same value overlap. The k smallest values of their union
estimate their similarity, which filters them, and the exact Jaccard similarity verifies the rest.

No list is ever expanded into its pairs, and none is cut short:

1. Documents with equal sets go on as one.
2. A document is listed only under the rarest values of its sketch, enough of them that any pair
   with a sufficient estimate shares one. Boilerplate thus makes no long lists.
3. Shingles that no other listed document has limit the size of a possible partner, the `reach`.
   A document leaves the lists that have nobody within its reach.
4. Each document is compared with the most central one of its longest list, its hub. That links
   nearly all of a large group of copies in linear time.
5. What shares a list and is not linked by then meets block against block, in tasks of bounded size.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskweir.llm.components import connected_components, relabel
from riskweir.llm.corpus import Corpus, ScratchSpace, keep
from riskweir.llm.kernels.arrays import run_starts, rebatch_by_key
from riskweir.llm.kernels.similarity import (
    Criteria,
    ShingleSets,
    shingle_sets,
    spanning_links,
)
from riskweir.llm.kernels.text import rebatch_by_size
from riskweir.llm.parcels import Batches
from riskweir.operators.skew import salted_join

# Approximate number of shingles per block. Each document counts as at least `_MIN_LOAD` shingles.
SHINGLES_PER_BLOCK = 500_000
_MIN_LOAD = 500


def group_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    sketch_size: int = 64,
    miss_chance: float = 1e-7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Every match is verified on the full sets. The false negative probability is at most
    `miss_chance` for a pair exactly at the threshold, and far lower for more similar pairs. Adds
    these columns:

    - `n_shingles`: the size of the shingle set;
    - `component_id`: the smallest id in the document's connected component, including its own;
    - `kept`: true only for that representative document of each group.

    Only A-Z is lowercased. A text shorter than one shingle becomes a single shingle. Null texts and
    texts without words have no shingles and form singleton groups. One of each set of duplicate
    rows is kept, and null ids sort last.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    criteria = Criteria.allowing(threshold, sketch_size, miss_chance)
    corpus = Corpus(docs, id=id_column, text=text_column)

    with ScratchSpace() as scratch:
        with ScratchSpace() as sketch_scratch:
            sketches = _compute_sketches(
                _compute_shingles(corpus.rows, shingle_words), sketch_size
            )
            sketches = _label_identical_sets(sketch_scratch.store(sketches, "sketches"))
            sketches = scratch.store(sketches, "sketches")
        postings = scratch.store(
            _build_prefix_postings(sketches.filter("key = label"), criteria), "postings"
        )

        indexed_docs = corpus.joined(postings.select("key").distinct(), "inner")
        sets = scratch.store(_compute_shingles(indexed_docs, shingle_words), "sets")
        size_bounds = scratch.store(_max_match_sizes(sets, criteria), "reach")
        postings, hubs = _prune_postings(postings.join(size_bounds, "key"), scratch)
        sets = sets.join(size_bounds, "key")

        hub_edges = scratch.store(
            _find_spanning_edges(_hub_comparison_groups(hubs), sets, criteria, scratch),
            "spokes",
        )
        clusters = scratch.store(_split_hub_clusters(hubs, hub_edges), "circles")
        edges = _find_spanning_edges(
            _cluster_comparison_groups(postings, clusters, scratch),
            sets,
            criteria,
            scratch,
        )

        members = sketches.drop("sketch")
        for roots in clusters.select("key", "label"), connected_components(
            edges, scratch
        ):
            members = scratch.store(relabel(members, "label", roots, "key"), "members")
        groups = keep(
            _with_group_representative(members, corpus.rows), "near-duplicates"
        )

    return corpus.result(
        corpus.joined(groups),
        n_shingles=F.col("n"),
        component_id=F.col("first_id"),
        kept=F.col("key") == F.col("first_key"),
    )


def _compute_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            lists = pa.ListArray.from_arrays(sets.offsets, sets.values)
            yield pa.record_batch(
                {"key": batch["key"], "n": np.diff(sets.offsets), "set": lists}
            )

    return docs.select("key", "text").mapInArrow(
        hash_shingles, "key long, n long, set array<long>"
    )


def _compute_sketches(sets: DataFrame, size: int) -> DataFrame:
    """Compute each set's `sketch` and 128-bit `fingerprint`. Empty sets get unique fingerprints."""
    key_if_empty = when(F.col("n") == 0, F.col("key"))
    hash_halves = [
        xxhash64(lit(half), "set", key_if_empty).alias(half) for half in ("high", "low")
    ]
    sketch = F.slice("set", 1, size).alias("sketch")
    return sets.select("key", "n", struct(*hash_halves).alias("fingerprint"), sketch)


def _label_identical_sets(sketches: DataFrame) -> DataFrame:
    """Add a `label` column with the smallest key among documents with the same shingle set."""
    representatives = sketches.groupBy("fingerprint").agg(F.min("key").alias("label"))
    return salted_join(sketches, representatives, ["fingerprint"], "key").drop(
        "fingerprint"
    )


def _build_prefix_postings(sketches: DataFrame, criteria: Criteria) -> DataFrame:
    """Build a prefix-filtered inverted index with one row per `value` and document.

    Two sketches with m common values share one that is not among the m - 1 most frequent of either.
    `centrality` increases with the document frequency of a sketch's values.
    """
    sketch_values = sketches.select("key", "n", explode("sketch").alias("value"))
    shared_values = sketch_values.groupBy("value").count().filter("count > 1")
    size = least("n", lit(criteria.sketch_size))
    min_estimate = criteria.least_estimate
    frequency_window = Window.partitionBy("key").orderBy(desc("count"), "value")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        salted_join(sketch_values, shared_values, ["value"], "key")
        .select(
            "value",
            "key",
            "n",
            row_number().over(frequency_window).alias("place"),
            (F.sum(log("count")).over(full_window) / size).alias("centrality"),
        )
        .filter(
            F.col("place") * min_estimate.denominator >= min_estimate.numerator * size
        )
        .drop("place")
    )


def _max_match_sizes(sets: DataFrame, criteria: Criteria) -> DataFrame:
    """Return the largest set size each document could match (`reach`), omitting those with none.

    Sets of sizes a and b with i common shingles match at threshold t if i >= t * (a + b - i), and i
    is at most the number of a document's shingles that also appear in another document.
    """
    shingles = sets.select("key", explode("set").alias("shingle"))
    doc_counts = shingles.groupBy("shingle").agg(
        count("*").alias("owners"), F.min("key").alias("key")
    )
    unique_counts = (
        doc_counts.filter("owners = 1").groupBy("key").agg(count("*").alias("private"))
    )
    n_shared = F.col("n") - coalesce("private", lit(0))
    n = F.col("n")
    numerator, denominator = criteria.threshold.as_integer_ratio()
    return (
        sets.select("key", "n")
        .join(unique_counts, "key", "left")
        .filter(n_shared * denominator >= n * numerator)
        .select(
            "key",
            (floor(n_shared * (numerator + denominator) / numerator) - n).alias(
                "reach"
            ),
        )
    )


def _prune_postings(
    postings: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the postings that can still produce a match, and each remaining document's `hub`."""
    postings = scratch.store(postings, "postings")
    list_stats = postings.groupBy("value").agg(
        count("*").alias("length"),
        F.min("n").alias("smallest"),
        F.min(struct(-F.col("centrality"), "key")).key.alias("hub"),
    )
    postings = salted_join(postings, list_stats.filter("length > 1"), ["value"], "key")
    postings = postings.filter("smallest <= reach").select(
        "value", "key", "length", "hub"
    )
    postings = scratch.store(postings, "postings")
    assignments = postings.groupBy("key").agg(
        F.max(struct("length", "hub")).hub.alias("hub")
    )
    # Assign every hub to itself, overriding its initial assignment.
    candidates = assignments.select(explode(array("key", "hub")).alias("key"), "hub")
    hubs = candidates.groupBy("key").agg(
        max_by("hub", F.col("key") == F.col("hub")).alias("hub")
    )
    return postings.select("value", "key"), scratch.store(hubs, "hubs")


def _hub_comparison_groups(hubs: DataFrame) -> DataFrame:
    """Build a comparison group per hub, with the hub on the left and its documents on the right."""
    is_hub = F.col("key") == F.col("hub")
    return hubs.select(
        "key",
        F.col("key").alias("label"),
        F.col("hub").alias("meeting"),
        is_hub.alias("on_left"),
    )


def _split_hub_clusters(hubs: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Split each hub's documents into a matched (`inner`) cluster and an unmatched cluster."""
    matched_keys = hub_edges.select(explode(array("a", "b")).alias("linked")).distinct()
    matches_hub = F.col("linked").isNotNull() | (F.col("key") == F.col("hub"))
    return hubs.join(matched_keys, F.col("key") == F.col("linked"), "left").select(
        "key",
        when(matches_hub, F.col("hub")).otherwise(F.col("key")).alias("label"),
        struct("hub", matches_hub.alias("inner")).alias("circle"),
    )


def _cluster_comparison_groups(
    postings: DataFrame, clusters: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build a comparison group for each pair of clusters that share a posting list.

    Each unmatched cluster is also paired with itself.
    """
    postings = scratch.store(postings.join(clusters, "key"), "postings")
    clusters_by_value = postings.select(
        "value", F.col("circle").alias("other")
    ).distinct()
    cluster, other = F.col("circle"), F.col("other")
    sides = when(cluster != other, array(cluster < other)).when(
        ~cluster.inner, lit([True, False])
    )
    group_id = xxhash64(least(cluster, other), greatest(cluster, other))
    members = salted_join(postings, clusters_by_value, ["value"], "key")
    members = members.select(
        "key", "label", group_id.alias("meeting"), explode(sides).alias("on_left")
    )
    return members.distinct()


def _find_spanning_edges(
    members: DataFrame, sets: DataFrame, criteria: Criteria, scratch: ScratchSpace
) -> DataFrame:
    """Return label edges (`a`, `b`) spanning all matches between each comparison group's two sides.

    Groups are identified by the `meeting` column. Each side is split into blocks, and each pair of
    left and right blocks is processed as one tile.
    """
    on_left = F.col("on_left")

    def count_blocks(side: Column) -> Column:
        load = F.sum(when(side, greatest("n", lit(_MIN_LOAD))))
        return ceil(load / SHINGLES_PER_BLOCK)

    def find_tile_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            values = batch["set"].values.to_numpy()
            offsets = batch["set"].offsets.to_numpy()
            columns = [
                batch[name].to_numpy(False) for name in ("on_left", "label", "reach")
            ]
            edges = set()
            for start, end in pairwise(
                [*run_starts(batch["tile"].to_numpy()), len(batch)]
            ):
                tile = ShingleSets(values, offsets[start : end + 1]), *(
                    col[start:end] for col in columns
                )
                edges.update(spanning_links(*tile, criteria))
            yield pa.record_batch(
                [*np.array([*edges], np.int64).reshape(-1, 2).T], ["a", "b"]
            )

    members = scratch.store(members.join(sets.select("key", "n"), "key"), "seats")
    group_stats = members.groupBy("meeting").agg(
        count_blocks(on_left).alias("lefts"),
        count_blocks(~on_left).alias("rights"),
        (F.min("label") < F.max("label")).alias("open"),
    )
    members = salted_join(
        members, group_stats.filter("open").dropna(), ["meeting"], "key"
    )
    block_id = pmod(
        xxhash64("key"), when(on_left, F.col("lefts")).otherwise(F.col("rights"))
    )
    n_opposite_blocks = when(on_left, F.col("rights")).otherwise(F.col("lefts"))
    block_pair = when(on_left, array(block_id, "opposite")).otherwise(
        array("opposite", block_id)
    )
    return (
        members.join(sets, "key")
        .withColumn("opposite", explode(sequence(lit(0), n_opposite_blocks - 1)))
        .select(
            xxhash64("meeting", block_pair).alias("tile"),
            "on_left",
            "label",
            "reach",
            "set",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_tile_edges, "a long, b long")
    )


def _with_group_representative(members: DataFrame, rows: DataFrame) -> DataFrame:
    ids = rows.select(F.col("key").alias("first_key"), F.col("id").alias("first_id"))
    representatives = (
        members.groupBy("label")
        .agg(F.min("key").alias("first_key"))
        .join(ids, "first_key")
    )
    return salted_join(members, representatives, ["label"], "key").drop("label")
