"""Allow or block URLs using rules, falling back to a word-based classifier.

Host names concatenate words, so they are first segmented with a unigram model. A multinomial naive
Bayes classifier is then trained on the host and path words to distinguish known bad URLs from all
others, and classifies the URLs that match no rule.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    tanh,
    transform,
    translate,
    when,
    xxhash64,
)

from riskweir.llm.corpus import Corpus, ScratchSpace, keep, text_udf
from riskweir.llm.kernels.segmentation import MAX_WORD_LETTERS, split_words
from riskweir.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

# Keywords typical of gambling, pharmacy, adult, advertising and spam sites, in alphabetical order.
SUSPICIOUS_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

# Size limits for the two broadcasts: the unigram model and the classifier's hashed features.
MAX_VOCABULARY = 1_000_000
_N_FEATURES = 1 << 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def fit_word_model(
    docs: DataFrame, *, min_share: float = 1e-6, text_column: str = "text"
) -> dict[str, float]:
    """Return log probabilities for words with a relative frequency of at least `min_share`.

    Text is lowercased and stripped of markup before counting.
    """
    if min_share < 1 / MAX_VOCABULARY:
        raise ValueError(f"min_share allows for more than {MAX_VOCABULARY} words")
    plain_text = regexp_replace(lower("text"), r"<[^<>]*>|&\w+;", " ")
    word = explode(regexp_extract_all(plain_text, lit(r"\p{L}+"), 0)).alias("word")
    words = Corpus(docs, text=text_column).rows.select(word)
    with ScratchSpace() as scratch:
        counts = (
            words.filter(length("word") <= MAX_WORD_LETTERS).groupBy("word").count()
        )
        counts = scratch.store(counts, "words")
        total = counts.agg(F.sum("count")).first()[0] or 0
        frequent_words = counts.filter(col("count") >= min_share * total).collect()
    return {word: math.log(count / total) for word, count in frequent_words}


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_model: Mapping[str, float],
    *,
    suspicious_words: Sequence[str] = SUSPICIOUS_WORDS,
    block_threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each page as allowed or blocked. `rules` has columns `host`, `path` and `verdict`.

    A rule matches URLs on its host or any subdomain by path prefix. The longest rule takes
    precedence, with ties resolved in favour of blocking. URLs that are blocked by a rule or have a
    suspicious word in the host are positive training examples; all others are negative. Adds:

    - `host` (ASCII-lowercased), `path`, and the segmented host as `host_words`;
    - `rule`, the matched rule's concatenated host and path, or null;
    - `verdict`: the rule's, otherwise "block" if `block_probability` exceeds `block_threshold`.

    A URL that is null or has no "://" gets an empty host and path. These and other URLs with no
    words have a null probability and default to allowed, as do all URLs if there are no positive
    examples. Rules containing nulls are ignored. Duplicate rows each count as a training example.
    """
    corpus = Corpus(pages, id=id_column, url=url_column)
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    # Segmentation must recognize suspicious words even if they are rare in the corpus.
    segment_udf = _make_segmentation_udf(
        pages, dict.fromkeys(suspicious_words, math.log(1e-4)) | dict(word_model)
    )
    urls = corpus.rows.select("key", host.alias("host"), path.alias("path"))
    urls = urls.withColumns(
        {f"{name}_words": segment_udf(name) for name in ("host", "path")}
    )

    with ScratchSpace() as scratch:
        urls = scratch.store(urls, "urls")
        urls_with_rules = scratch.store(
            urls.join(_match_longest_rules(urls, rules), "key", "left"), "ruled"
        )
        is_suspicious = arrays_overlap(
            "host_words", lit(list(suspicious_words)).cast("array<string>")
        )
        log_odds = _naive_bayes_log_odds(
            urls_with_rules, is_suspicious | col("blocks").eqNullSafe(True)
        )
        scored_urls = keep(
            urls_with_rules.drop("path_words").join(log_odds, "key", "left"),
            "judged-urls",
        )

    probability = (1 + tanh(col("log_odds") / 2)) / 2
    return corpus.result(
        corpus.joined(scored_urls),
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=when(
            coalesce("blocks", probability > block_threshold), BLOCK
        ).otherwise(ALLOW),
        block_probability=probability,
        host_words=col("host_words"),
    )


def _make_segmentation_udf(
    pages: DataFrame, word_model: dict[str, float]
) -> Callable[[str], Column]:
    if len(word_model) > 2 * MAX_VOCABULARY:
        raise ValueError("the word model is too large to be broadcast")
    broadcast_model = pages.sparkSession.sparkContext.broadcast(word_model)

    def segment_batch(texts: pa.Array) -> pa.Array:
        segment = cache(lambda text: split_words(text, broadcast_model.value))
        return pa.array(map(segment, texts.to_pylist()), pa.list_(pa.string()))

    return text_udf(segment_batch, "array<string>")


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `blocks` flag for each `key` that has a match."""
    rules = rules.select(
        translate("host", ascii_uppercase, ascii_lowercase).alias("domain"),
        col("path").alias("prefix"),
        (col("verdict") == BLOCK).alias("blocks"),
    ).dropna()
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = [substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    domains = urls.select("key", "path", explode(array_distinct(array(*suffixes))))
    domain_matches = salted_join(
        domains.toDF("key", "path", "domain"), rules, ["domain"], "key"
    )
    rule = concat("domain", "prefix").alias("rule")
    return (
        domain_matches.filter(startswith("path", "prefix"))
        .groupBy("key")
        .agg(F.max(struct(length(rule), "blocks", rule)).alias("longest"))
        .select("key", "longest.rule", "longest.blocks")
    )


def _naive_bayes_log_odds(urls: DataFrame, label: Column) -> DataFrame:
    """Return the add-one smoothed `log_odds` that `label` is true for each `key` that has words."""

    def hash_features(column_name: str) -> Column:
        def hash_word(word: Column) -> Column:
            normalized_word = regexp_replace(word, r"^\d+$", "0")
            return pmod(xxhash64(lit(column_name), normalized_word), lit(_N_FEATURES))

        return transform(column_name, hash_word)

    urls = urls.withColumn("label", label)
    class_aggs = count_if("label").alias("blocked"), count_if(~col("label")).alias(
        "allowed"
    )
    # Count each word once per URL so that a single long URL cannot bias the model.
    feature = explode(
        array_union(hash_features("host_words"), hash_features("path_words"))
    )
    tokens = urls.select("key", "label", feature.alias("feature"))
    counts = tokens.groupBy("feature").agg(*class_aggs).toArrow()
    class_counts = urls.agg(*class_aggs).first()

    def log_likelihood(class_name: str) -> Column:
        return log(
            (col(class_name) + 1) / (sum(counts[class_name].to_pylist()) + len(counts))
        )

    prior_log_odds = math.log((class_counts.blocked + 1) / (class_counts.allowed + 1))
    counts_df = urls.sparkSession.createDataFrame(counts).filter(lit(all(class_counts)))
    weight = log_likelihood("blocked") - log_likelihood("allowed")
    scored = tokens.join(
        broadcast(counts_df.select("feature", weight.alias("weight"))), "feature"
    )
    return scored.groupBy("key").agg(
        (prior_log_odds + F.sum("weight")).alias("log_odds")
    )
