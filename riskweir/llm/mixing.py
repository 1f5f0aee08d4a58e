"""Mix sources to target weights using full copies plus Pareto order sampling for the remainder.

A source whose target is r times its size always contributes floor(r) copies of each document. For
the remainder, each document gets an inclusion probability and is ranked by its random odds divided
by its inclusion odds (Rosén, 1997). The lowest ranks are sampled. The sample size is fixed in
words rather than documents, so a source misses its target by at most half a document.

Uses only built-in Spark SQL functions. The text column is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    nanvl,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskweir.llm.corpus import Corpus, ScratchSpace, keep, uniform, word_count
from riskweir.operators.frames import with_pushdown_barrier

# The sampling plan, a few numbers per source, is computed in a single task and broadcast.
MAX_SOURCES = 1_000_000

# Ranks are aggregated into this many buckets per source, and only the cutoff bucket is sorted.
RANK_CELLS = 1 << 14


def cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`.

    Sources are sorted in code point order, nulls last.
    """
    sources = docs.select(col(source_column).alias("source")).distinct()
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", lit(list(pattern))[source_idx % len(pattern)])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: int = 2,
    length_power: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's copy count in the mix. `weights` has columns `source` and `weight`.

    A budget of `volume` times the total word count is allocated to sources by weight. Each source
    is capped at `max_epochs` times its own word count, and any shortfall is redistributed to the
    others. Inclusion probabilities scale with document size raised to `length_power`: 0 makes them
    uniform, while higher powers guarantee inclusion of the longest documents, which keeps them from
    skewing a small source's total. Adds these columns:

    - `size` in words, and the source's `source_size` and `target`;
    - `copies`, and `taken`, the total word count of those copies.

    The result is deterministic for the same rows and seed. Null and empty texts have size 0 and are
    never sampled. Null is treated as a regular source, and sources without a positive weight
    contribute nothing. Duplicate rows are sampled independently.
    """
    corpus = Corpus(docs, id=id_column, text=text_column, source=source_column)
    sized_docs = with_pushdown_barrier(
        corpus.rows.withColumn("size", word_count("text")), "size"
    ).withColumns(
        {"stratum": _stratum("source"), "priority": ceil(F.pow("size", length_power))}
    )
    with ScratchSpace() as scratch:
        sizes = scratch.store(
            sized_docs.select("key", "stratum", "size", "priority"), "sizes"
        )
        plan = scratch.store(
            _build_sampling_plan(sizes, weights, volume, max_epochs), "recipe"
        )
        cutoffs = _sampling_cutoffs(_add_sampling_ranks(sizes, plan, seed))
        plan = keep(plan.join(cutoffs, "stratum", "left"), "recipe")

    before_cutoff = coalesce(struct("rank", "key") < col("cutoff"), lit(True))
    is_sampled = (col("inclusion") > 0) & before_cutoff
    copies = when(
        col("size") > 0, col("whole_copies") + is_sampled.cast("long")
    ).otherwise(0)
    return corpus.result(
        _add_sampling_ranks(sized_docs, plan, seed),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=copies * col("size"),
        copies=copies,
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, numbering them in `copy`."""
    return mixed_docs.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _stratum(source: str) -> Column:
    return xxhash64(col(source).cast("string"))


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, number of full copies and remaining words to sample.

    Uses water-filling: sources reach their caps in order of cap / weight. Each source yields a
    candidate words-per-weight level by assuming that only the preceding sources are capped. The
    actual level is the maximum of these.
    """
    source_stats = sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        F.sum(col("size").cast("decimal(19)") * col("priority")).alias("mass"),
    )
    if source_stats.count() > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    weights = weights.filter(nanvl("weight", lit(0)) > 0)
    weights = weights.groupBy(_stratum("source").alias("stratum")).agg(
        F.sum("weight").cast("double").alias("weight")
    )

    size = col("source_size")
    weight = col("weight")
    cap = max_epochs * size
    running_window = Window.orderBy(asc_nulls_last(cap / weight), "stratum")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = volume * F.sum(size).over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    levels = source_stats.join(weights, "stratum", "left").withColumn(
        "level", remaining_words / remaining_weight
    )
    target = least(cap, coalesce(weight * F.max("level").over(full_window), lit(0.0)))

    whole_copies = coalesce(floor(try_divide("target", size)), lit(0))
    to_sample = col("target") - whole_copies * size
    return levels.withColumn("target", target).select(
        "stratum",
        "source_size",
        "target",
        whole_copies.alias("whole_copies"),
        to_sample.alias("to_sample"),
        coalesce(try_divide(to_sample, "mass"), lit(0.0)).alias("per_priority"),
    )


def _add_sampling_ranks(sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Join the sampling plan and add the `inclusion` probability and `rank`.

    The rank is q / (1 + q) for odds ratio q, and 0 when the inclusion probability is 1.
    """
    inclusion = least(col("priority") * col("per_priority"), lit(1.0))
    draw = uniform(seed, "mixing")
    odds_num = draw * (1 - inclusion)
    odds_denom = (1 - draw) * inclusion
    rank_columns = {"inclusion": inclusion, "rank": odds_num / (odds_num + odds_denom)}
    return sizes.join(broadcast(plan), "stratum").withColumns(rank_columns)


def _sampling_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return each source's `cutoff`: the first (rank, key) excluded from its sample, if any."""
    ranked = ranked.filter("inclusion > 0 AND size > 0")
    always_included = col("inclusion") >= 1
    ranked = ranked.withColumn(
        "cell", when(~always_included, floor(col("rank") * RANK_CELLS))
    )
    buckets = ranked.groupBy("stratum", "to_sample", "cell").agg(
        F.sum("size").alias("words")
    )
    bucket_window = Window.partitionBy("stratum").orderBy(asc_nulls_first("cell"))
    buckets = buckets.withColumn("through", F.sum("words").over(bucket_window))
    cutoff_buckets = (
        buckets.filter("cell IS NOT NULL AND through > to_sample")
        .groupBy("stratum")
        .agg(
            F.min("cell").alias("cell"), F.min(expr("through - words")).alias("before")
        )
    )

    rank_window = Window.partitionBy("stratum").orderBy("rank", "key")
    midpoint = col("before") + F.sum("size").over(rank_window) - col("size") / 2
    bucket_end = (col("cell") + 1) / RANK_CELLS
    cutoff_rank = when(midpoint > col("to_sample"), col("rank")).otherwise(bucket_end)
    candidates = ranked.join(broadcast(cutoff_buckets), ["stratum", "cell"]).withColumn(
        "rank", cutoff_rank
    )
    return candidates.groupBy("stratum").agg(
        F.min(struct("rank", "key")).alias("cutoff")
    )
