"""Build a training mix from raw documents: language ID, deduplication, decontamination, mixing.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
written as Parquet to shared storage, so losing an executor does not recompute earlier stages.

In every stage, texts are never truncated, rows with a null id are treated as regular documents,
columns outside `DOCUMENT_COLUMNS` are ignored and dropped, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskweir.llm.corpus import WORD_PATTERN, ScratchSpace, keep
from riskweir.llm.decontamination import find_contamination
from riskweir.llm.inputs import read_table
from riskweir.llm.language_id import fit_language_profiles, identify_languages
from riskweir.llm.mixing import mix_sources, explode_copies, cyclic_weights
from riskweir.llm.near_duplicates import group_near_duplicates
from riskweir.llm.queries import MIX_VOLUME, MIX_WEIGHTS
from riskweir.llm.suffix_dedup import remove_repeated_bytes
from riskweir.operators.frames import with_pushdown_barrier
from riskweir.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain letters and are at least half in a single learned language.

    Null and empty texts are dropped, and duplicate rows get the same result. Rows with a null
    `lang` are excluded from fitting but still scored; if every `lang` is null, all rows are dropped.
    """
    labelled_df = identify_languages(docs, fit_language_profiles(docs))
    return labelled_df.filter(labelled_df.score >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    One of several repeated rows stays, and null ids come last. Null and empty texts all stay.
    """
    return group_near_duplicates(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings, then drop documents with no words left.

    Null and empty texts are dropped, as are duplicate rows of 200 bytes or more. `n_chars` is
    recomputed.
    """
    cleaned_df = with_pushdown_barrier(remove_repeated_bytes(docs), "clean_text")
    cleaned_df = cleaned_df.withColumns(
        {"text": cleaned_df.clean_text, "n_chars": length("clean_text").cast("long")}
    )
    return cleaned_df.filter(cleaned_df.text.rlike(WORD_PATTERN)).select(
        *DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and duplicate rows get the same result. If the benchmark is
    empty, all rows are kept.
    """
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~flagged_df.contaminated).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources with the standard weights, returning one row per document `copy`.

    Null and empty texts are never sampled, null counts as its own source, and duplicate rows are
    sampled separately.
    """
    mixed_df = mix_sources(docs, cyclic_weights(docs, MIX_WEIGHTS), volume=MIX_VOLUME)
    return explode_copies(mixed_df).select(*DOCUMENT_COLUMNS, "copy")


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, retaining only the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ScratchSpace() as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return keep(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
