"""DuckDB reference SQL for the ``queries`` expressible in plain SQL, used to verify test results."""

from string import ascii_lowercase, ascii_uppercase


def _extract_words_sql(pattern: str) -> str:
    lowercase_sql = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_ALPHANUMERIC_WORDS_SQL = _extract_words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_TOKENS_SQL = _extract_words_sql(r"[^\x20\x09-\x0D]+")

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 13) AS size
    FROM benchmark),
windows AS (
    SELECT item, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS w
    FROM items WHERE size > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS w
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n, list_sort(list_distinct(list(item))) AS met
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place
          FROM runs JOIN windows USING (w))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(met), 0) AS n_items,
       sha256(coalesce(array_to_string(met, ','), '')) AS items_sha256,
       coalesce(20 * n >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[i], words[i + 1], words[i + 2])
        FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
members AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n"""
