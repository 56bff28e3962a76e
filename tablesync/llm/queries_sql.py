"""DuckDB SQL reference implementations of some of the corpus reports."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list
    FROM documents
),
placed AS (
    SELECT doc_id, len(list) AS n_words, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM words
)"""


def _build_ngrams_cte(width: int) -> str:
    """Build a CTE with the ``width``-word n-gram starting at each word, or null if incomplete."""
    return f"""
runs AS (
    SELECT *, CASE WHEN place + {width - 1} <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) END AS run
    FROM placed
)"""


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE {_WORDS_CTE}, {_build_ngrams_cte(5)},
shingles AS (
    SELECT doc_id, run FROM runs WHERE run IS NOT NULL
    UNION
    SELECT doc_id, array_to_string(list, ' ') FROM words WHERE len(list) BETWEEN 1 AND 4
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.run = b.run AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""

# Covers the base rules only, not the isolation forest's decision or anomaly score.
QUALITY_BASE_RULES_SQL = rf"""
WITH {_WORDS_CTE}, {_build_ngrams_cte(8)},
flagged AS (SELECT *, count(run) OVER (PARTITION BY doc_id, run) > 1 AS repeats FROM runs),
marked AS (
    SELECT doc_id, word,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeated
    FROM flagged
),
by_word AS (
    SELECT doc_id, sum(length(word)) AS word_chars, count(*) FILTER (repeated) AS n_repeat_words
    FROM marked GROUP BY doc_id
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM words)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
),
counted AS (
    SELECT doc_id, len(list) AS n_words, coalesce(word_chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM words LEFT JOIN by_word USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed FROM counted
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule,
       coalesce(rules.verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(rules.host) DESC, length(rules.path) DESC
) = 1
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_WORDS_CTE}, {_build_ngrams_cte(20)},
flagged AS (
    SELECT *, run IS NOT NULL
              AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM runs
),
marked AS (
    SELECT doc_id, word, place,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM flagged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
