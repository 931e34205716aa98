"""DuckDB equivalents of the corpus queries that can be expressed entirely in SQL."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place : place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM worded),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other),
groups AS (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN groups USING (doc_id)"""

CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([
        array_to_string(words[place : place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0),
worded AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
phrases AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first, unnest([
        array_to_string(words[place : place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows)),
covered AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS word
    FROM phrases JOIN windows USING (size, phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE
texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
judged AS (
    SELECT doc_id, part, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed
    FROM texts),
kinds AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)),
met AS (
    SELECT *, instr(filter_order, letter) AS step, contains(failed, letter) AS fails, coalesce(list_min(
        [instr(filter_order, own) FOR own IN string_split(failed, '') IF own != '']), 6) AS removed_at
    FROM kinds, orders, letters WHERE length(filter_order) = 5),
steps AS (
    SELECT part, filter_order, step, letter,
        sum(if(removed_at > step, n, 0)) AS kept, sum(if(removed_at = step, n, 0)) AS removed,
        sum(if(fails AND removed_at < step, n, 0)) AS redundant, sum(if(failed = letter, n, 0)) AS unique_fails,
        sum(if(removed_at = step, good, 0)) AS good_lost, sum(if(removed_at = step, toxic, 0)) AS toxic_lost
    FROM met GROUP BY ALL)
SELECT * EXCLUDE letter, sum(removed) OVER (PARTITION BY part, letter) AS shapley FROM steps"""
