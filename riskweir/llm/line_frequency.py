"""Quality filtering based on per-document statistics and per-host boilerplate line frequency.

Uses only built-in Spark SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskweir.llm.corpus import (
    WORD_PATTERN,
    Corpus,
    ScratchSpace,
    keep,
    let,
    word_count,
    extract_words,
)
from riskweir.operators.frames import with_pushdown_barrier
from riskweir.operators.skew import salted_join

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for base quality checks, boilerplate detection and content left after removal.

    A line is boilerplate for a host if it appears in more than `max_line_documents` of the host's
    documents, or in at least `min_line_documents` and more than `max_line_percent` percent of them.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_line_documents: int = 20
    min_line_documents: int = 3
    max_line_percent: int = 5
    min_words_left: int = 20
    max_removed_percent: int = 50


def remove_frequent_lines(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Remove each host's boilerplate lines and flag documents that fail the quality checks.

    Lines are compared by their letters, ignoring case, with every number normalized to the same
    placeholder. Adds these columns:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates of an earlier line) and
      `n_repeat_words` (words in a repeated trigram), all computed on the original text;
    - `base_failed`: true if the document has too few words or too many repeated words;
    - `kept`: true unless the base checks failed or too little text remains after removal;
    - `n_removed_lines`, `n_removed_words` and `clean_text`.

    Null and empty texts have no words and fail; null texts stay null. Lines without words are never
    removed. Null hosts are treated as one host, and duplicate rows count as separate documents.
    """
    corpus = Corpus(docs, id=id_column, text=text_column, host=host_column)
    with ScratchSpace() as scratch:
        lines = scratch.store(_hash_lines(corpus.rows), "lines")
        frequent_lines = _find_frequent_lines(corpus.rows, lines, limits, scratch)
        removed_lines = salted_join(
            lines, frequent_lines, ["host", "line"], "key", "left_semi"
        )
        removed_lines = removed_lines.groupBy("key").agg(
            collect_list("number").alias("numbers"),
            F.sum("n_words").alias("removed_words"),
        )
        removed_lines = keep(removed_lines, "removed-lines")

    corpus.rows = with_pushdown_barrier(
        corpus.rows.withColumn("counts", _base_counts("text")), "counts"
    )
    counts = col("counts")
    line_numbers = coalesce("numbers", array())
    removed_words = coalesce("removed_words", lit(0))
    too_repetitive = (
        100 * counts.n_repeat_words > limits.max_repeated_percent * counts.n_words
    )
    base_failed = (counts.n_words < limits.min_words) | too_repetitive
    too_much_removed = 100 * removed_words > limits.max_removed_percent * counts.n_words
    post_removal_failed = (
        counts.n_words - removed_words < limits.min_words_left
    ) | too_much_removed
    return corpus.result(
        corpus.joined(removed_lines),
        **{name: counts[name] for name in corpus.rows.schema["counts"].dataType.names},
        base_failed=base_failed,
        kept=~base_failed & ~post_removal_failed,
        n_removed_lines=size(line_numbers).cast("long"),
        n_removed_words=removed_words,
        clean_text=_remove_lines("text", line_numbers),
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "key", "host", posexplode(split("text", "\n")).alias("number", "line")
    )
    normalized = regexp_replace(lower("line"), r"[^\p{L}\p{M}\p{N}]+", "")
    return lines.filter(col("line").rlike(WORD_PATTERN)).select(
        "key",
        "number",
        xxhash64("host").alias("host"),
        xxhash64(regexp_replace(normalized, r"\p{N}+", "0")).alias("line"),
        word_count("line").alias("n_words"),
    )


def _find_frequent_lines(
    docs: DataFrame, lines: DataFrame, limits: QualityThresholds, scratch: ScratchSpace
) -> DataFrame:
    n_docs = col("n_docs")
    exceeds_count = n_docs > limits.max_line_documents
    doc_counts = lines.groupBy("host", "line").agg(
        count_distinct("key").alias("n_docs")
    )
    candidates = scratch.store(
        doc_counts.filter(exceeds_count | (n_docs >= limits.min_line_documents)),
        "shared",
    )
    host_counts = docs.groupBy(xxhash64("host").alias("host")).agg(
        F.count("*").alias("host_docs")
    )
    exceeds_percent = 100 * n_docs > limits.max_line_percent * col("host_docs")
    line_stats = salted_join(candidates, host_counts, ["host"], "line")
    return line_stats.filter(exceeds_count | exceeds_percent).select("host", "line")


def _remove_lines(text_column: str, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), array_size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda idx: lines[idx]), "\n")

    return let(split(text_column, "\n"), join_remaining_lines)


def _base_counts(text_column: str) -> Column:
    text = coalesce(text_column, lit(""))
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines_with_words,
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": _words_in_repeated_trigrams(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), build_counts)


def _words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting by hash makes equal trigrams adjacent, which keeps this cheap for long texts.
    """

    def hash_trigram(word: Column, pos: Column) -> Column:
        return xxhash64(word, words[pos + 1], words[pos + 2])

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(entry: Column, idx: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_trigrams, idx + step).triple for step in (-1, 1)
            )
            return (entry.triple == prev_hash) | (entry.triple == next_hash)

        positions = transform(
            F.filter(sorted_trigrams, is_repeated), lambda x: sequence(x.at, x.at + 2)
        )
        return size(array_distinct(flatten(positions)))

    def count_repeated_words(hashes: Column) -> Column:
        indexed = transform(
            hashes, lambda x, pos: struct(x.alias("triple"), pos.alias("at"))
        )
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_repeats, let(sort_array(indexed), count_covered_words)
        ).otherwise(0)

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return let(transform(first_words, hash_trigram), count_repeated_words)
