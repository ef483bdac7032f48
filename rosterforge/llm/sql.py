"""Reference implementations of selected corpus reports in plain DuckDB SQL, used by the tests."""


def _words(table: str, text_expr: str, pattern: str) -> str:
    """Build two CTEs: `<table>_rows`, which adds `row_no` and `words`, and `<table>_words`, a row per word."""
    return f"""
{table}_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, regexp_extract_all(coalesce({text_expr}, ''), '{pattern}') AS words
    FROM {table}
), {table}_words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM {table}_rows
)"""


def _word_window_sql(window_size: int) -> str:
    frame = f"ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING"
    return f"list(word) OVER (PARTITION BY row_no ORDER BY word_no {frame})"


_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_SPACE = r"[^\x20\x09-\x0D]+"

BENCHMARK_OVERLAP = f"""
WITH {_words("documents", _LOWER_CASE, _ALPHANUMERIC)}, {_words("benchmark", _LOWER_CASE, _ALPHANUMERIC)},
item_windows AS (
    SELECT item_id::VARCHAR AS item_id, {_word_window_sql(10)} AS phrase
    FROM benchmark_words JOIN benchmark_rows USING (row_no)
    QUALIFY len(phrase) = least(n_words, 10)
), document_windows AS (
    SELECT row_no, word_no, {_word_window_sql(10)} AS ahead FROM documents_words
), hits AS (
    SELECT row_no, item_id, unnest(range(word_no, word_no + len(phrase))) AS hit_word
    FROM document_windows JOIN item_windows ON ahead[1] = phrase[1] AND ahead[:len(phrase)] = phrase
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit_word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT row_no, doc_id, words FROM documents_rows) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

QUALITY_VERDICTS = rf"""
WITH {_words("documents", "text", _NON_SPACE)}, windows AS (
    SELECT row_no, word_no, {_word_window_sql(3)} AS phrase FROM documents_words QUALIFY len(phrase) = 3
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS words_covered
    FROM (SELECT row_no, unnest(range(word_no, word_no + 3)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1))
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '{_NON_SPACE}')] AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(words_covered, 0) AS n_repeat_words,
        len([word FOR word IN words IF regexp_matches(word, '\p{{Lu}}{{2}}')]) AS n_shouted,
        len([word FOR word IN words IF NOT regexp_matches(word, '\p{{L}}')]) AS n_letterless
    FROM documents_rows LEFT JOIN repeats USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND NOT (n_dup_lines > 2 AND 100 * n_dup_lines > 30 * len(lines))
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * n_letterless <= 20 * n_words
        AND 100 * n_shouted <= 50 * n_words AS kept
FROM measured
"""

REPEATED_PHRASES = f"""
WITH {_words("documents", "text", _NON_SPACE)}, windows AS (
    SELECT doc_id, row_no, word_no AS start, {_word_window_sql(20)} AS phrase
    FROM documents_words JOIN documents_rows USING (row_no)
    QUALIFY len(phrase) = 20
), removed AS (
    SELECT DISTINCT row_no, unnest(range(start, start + 20)) AS word_no
    FROM (FROM windows QUALIFY rank() OVER (PARTITION BY phrase ORDER BY doc_id NULLS LAST, start) > 1)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS kept_words
    FROM documents_words ANTI JOIN removed USING (row_no, word_no)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_words, '')) AS kept_sha256
FROM documents_rows LEFT JOIN kept USING (row_no)
"""
