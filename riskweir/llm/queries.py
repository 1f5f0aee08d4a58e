"""Queries that run each corpus operator on a data directory and return a per-document report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    get,
    lit,
    sha2,
    size,
)
from pyspark.sql.types import StructType

from riskweir.llm.corpus import extract_words
from riskweir.llm.decontamination import find_contamination
from riskweir.llm.importance_resampling import fit_log_ratios, resample
from riskweir.llm.inputs import read_table
from riskweir.llm.language_id import fit_language_profiles, identify_languages
from riskweir.llm.line_frequency import remove_frequent_lines
from riskweir.llm.mixing import mix_sources, cyclic_weights
from riskweir.llm.near_duplicates import group_near_duplicates
from riskweir.llm.substring_dedup import remove_repeated_words
from riskweir.llm.suffix_dedup import remove_repeated_bytes
from riskweir.llm.suffix_tree import fit_suffix_tree, score_texts
from riskweir.llm.url_filter import ALLOW, BLOCK, fit_word_model, classify_urls
from riskweir.operators.frames import create_local_df
from riskweir.operators.skew import MAX_BROADCAST_KEYS

# Default mix: weights assigned to sources round-robin, and output size relative to the corpus.
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def _is_held_out(n_folds: int) -> Column:
    """Return a predicate for the one fold out of `n_folds` that is held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 2, lit(False))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, source boilerplate counts and `kept` flag."""
    evaluated = remove_frequent_lines(read_table(spark, data_dir, "documents"))
    return evaluated.drop("text", "lang", "source", "n_chars", "clean_text")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~docs.held_out))
    )
    n_spans = size("lang_spans").cast("long").alias("n_spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the most similar item."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        "similarity",
        get("matches", 0).item_id.alias("item_id"),
        size("matches").cast("long").alias("n_items"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus towards documents labelled high-quality and non-toxic.

    The sampling fraction is their share of the labelled documents, or 1.0 if there are no labels.
    """
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_target = (labels.quality == 1) & (labels.toxic == 0)
    n_targets, n_labelled = labels.agg(count_if(is_target), count(is_target)).first()
    target_ids = labels.filter(is_target).select("doc_id")
    target_ids = (
        broadcast(target_ids) if n_targets <= MAX_BROADCAST_KEYS else target_ids
    )
    log_ratios = fit_log_ratios(docs.join(target_ids, "doc_id", "left_semi"), docs)
    sampled = resample(docs, log_ratios, n_targets / n_labelled if n_labelled else 1.0)
    return sampled.select("doc_id", "kept", "log_weight", "sampling_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, segmenting hosts with a word model fitted on the pages."""
    pages = read_table(spark, data_dir, "pages")
    schema = StructType.fromDDL("host string, path string, verdict string")
    word_model = fit_word_model(pages, text_column="html")
    return classify_urls(
        pages, create_local_df(spark, URL_RULES, schema), word_model
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
        array_join("host_words", " ").alias("host_words"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its group of near duplicates at a similarity of 0.85."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, cyclic_weights(docs, MIX_WEIGHTS), volume=MIX_VOLUME)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and summarize the result per document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and summarize each document."""
    return remove_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(extract_words("clean_text"), " "), 256).alias("kept_sha256"),
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using a suffix tree fitted on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(7)
    )
    scored = score_texts(docs, fit_suffix_tree(docs.filter(~docs.held_out)))
    return scored.drop("text", "lang", "source", "n_chars")
