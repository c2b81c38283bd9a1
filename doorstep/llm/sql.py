"""DuckDB SQL reference implementations of the corpus queries that need no tokenizer or trained model."""

import string

_WORDS = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORDS = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TEXT = "coalesce(text, '')"
_LOWER = f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _ngram_windows_sql(source: str, width: str, last_start: str) -> str:
    """Build SQL that explodes the ``words`` of ``source`` into one row per n-gram, with ``start`` and ``phrase``."""
    return f"""SELECT * EXCLUDE (words), unnest(generate_series(1, {last_start})) AS start,
        unnest([array_to_string(words[i:i + {width} - 1], ' ') FOR i IN generate_series(1, {last_start})]) AS phrase
        FROM {source}"""


NEAR_DEDUP = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_WORDS}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, phrase FROM ({_ngram_windows_sql("split", "4", "greatest(len(words) - 3, least(len(words), 1))")})
),
sizes AS (SELECT doc_id, count(phrase) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (phrase) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORDS}) AS words FROM documents),
repeated AS (FROM ({_ngram_windows_sql("split", "35", "len(words) - 34")}) QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
kept AS (
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id) GROUP BY doc_id, n_words"""

DECONTAMINATION = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC_WORDS}) AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWER}, {_ALPHANUMERIC_WORDS}) AS words,
        least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
),
hits AS (
    SELECT doc_id, item, unnest(range(page.start, page.start + width)) AS place
    FROM ({_ngram_windows_sql("split, (SELECT DISTINCT width FROM items)", "width", "len(words) - width + 1")}) page
    JOIN ({_ngram_windows_sql("items", "width", "len(words) - width + 1")}) USING (phrase, width)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
