"""Independent DuckDB SQL reference implementations of the exact corpus queries."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Covers the license_scan columns that depend only on exact phrase matching.
LICENSE_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(label, wording) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
        ('apache-2', ['apache', 'license', 'version', '2']),
        ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label,
        unnest(list_filter(range(len(words)), lambda i: words[i + 1:i + len(wording)] = wording))
            AS place
    FROM texts JOIN phrases ON list_has_all(words, wording)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

_NUMBERED_WORDS_CTE = f"""texts AS (
    SELECT doc_id, {_TEXT_SQL} AS text, {_WORDS_SQL_TEMPLATE.format(_TEXT_SQL)} AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM texts
)"""

# Covers the quality_verdicts columns that do not require a language profile.
REPETITION_COUNTS_SQL = rf"""
WITH {_NUMBERED_WORDS_CTE}, windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM numbered QUALIFY place + 5 <= n_words
), twice AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM twice) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(text, chr(10)),
        lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_SQL_TEMPLATE.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM texts
), windows AS (
    SELECT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM numbered QUALIFY place = 0 OR place + 5 <= n_words
), sets AS MATERIALIZED (
    SELECT doc_id, list_sort(list_distinct(list(run))) AS shingles
    FROM documents LEFT JOIN windows USING (doc_id) GROUP BY doc_id
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings AS a JOIN postings AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(len(shingles) > 0, min(doc_id) OVER (PARTITION BY shingles), doc_id) AS representative
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_NUMBERED_WORDS_CTE}, windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM numbered
), judged AS (
    SELECT doc_id, place, word, place + 20 <= n_words
        AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT doc_id, place, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
