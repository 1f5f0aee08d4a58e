"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

QUALITY_RULES = rf"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
           count(*) OVER (PARTITION BY source) AS host_docs
    FROM documents
), triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
           unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
    FROM docs
), repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS n_repeat_words
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) s(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, regexp_replace(regexp_replace(
                  lower(line), '[^\pL\pM\pN]+', '', 'g'), '\pN+', '0', 'g')) AS n_docs
    FROM (SELECT doc_id, source, host_docs, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, {_WORD_PATTERN})
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (frequent) AS n_removed_lines,
           sum(len(regexp_extract_all(line, {_WORD_PATTERN}))) FILTER (frequent) AS n_removed_words
    FROM (SELECT *, n_docs > 20 OR n_docs >= 3 AND 20 * n_docs > host_docs AS frequent FROM lines)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= 20
           AND 2 * n_removed_words <= n_words AS kept,
       n_removed_lines, n_removed_words
FROM counts
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i : i + 4], ' ')
                                  FOR i IN range(1, greatest(len(words) - 3, 2))
                                  IF len(words) > 0]) AS shingles
    FROM docs
), members AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
"""

REPEATED_WORDS = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS first,
           unnest([words[i : i + 19] FOR i IN range(1, len(words) - 18)]) AS content
    FROM docs
), later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
), removed AS (
    SELECT doc_id, list(DISTINCT first + step) AS places
    FROM later, range(20) s(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_removed,
       sha256(coalesce(array_to_string([words[i] FOR i IN range(1, len(words) + 1)
                                        IF i NOT IN coalesce(places, [])], ' '), '')) AS kept_sha256
FROM docs LEFT JOIN removed USING (doc_id)
"""
