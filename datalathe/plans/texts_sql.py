"""DuckDB SQL for the text queries that do not require a fitted model."""

_WORDS = r"""(
    SELECT phrase_id, lower(unnest(found)) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT phrase_id, regexp_extract_all(phrase, '[\pL\pN_]+') AS found FROM review_phrases))"""

LEXICON_SENTIMENT = f"""
WITH rated AS (SELECT phrase_id, valence FROM {_WORDS} JOIN vocabulary USING (word) WHERE isfinite(valence)),
sums AS (
    SELECT phrase_id, count(valence)::INT AS rated_tokens, coalesce(round(fsum(valence), 12), 0) AS s
    FROM review_phrases LEFT JOIN rated USING (phrase_id) GROUP BY 1)
SELECT phrase_id, rated_tokens, s / sqrt(s * s + 15) AS compound, (s > 0)::INT AS predicted FROM sums
"""

PHRASE_TOKEN_SEQUENCES = f"""
WITH encoded AS (
    SELECT phrase_id, list(coalesce(token_id, 3) ORDER BY place) AS ids,
           string_agg(if(token_id IS NULL, '<unk>', word), ' ' ORDER BY place) AS decoded
    FROM {_WORDS} LEFT JOIN vocabulary USING (word) WHERE place <= 254 GROUP BY 1),
batched AS (
    SELECT phrase_id, split_name,
           (row_number() OVER (PARTITION BY split_name ORDER BY phrase_id) - 1) // 128 AS batch_no,
           [0] || coalesce(ids, []) || [2] AS marked, coalesce(decoded, '') AS decoded
    FROM review_phrases LEFT JOIN encoded USING (phrase_id))
SELECT phrase_id, split_name, batch_no, len(marked)::INT AS sequence_length,
       list_resize(marked, max(len(marked)) OVER (PARTITION BY split_name, batch_no), 1) AS token_ids, decoded
FROM batched
"""

PHRASE_TOKEN_ATTRIBUTES = r"""
WITH tokens AS (
    SELECT phrase_id, (generate_subscripts(found, 1) - 1)::INT AS token_no, unnest(found) AS token
    FROM (SELECT phrase_id, regexp_extract_all(phrase, '[\pL\pN_]+|[^\s\v\x85\pZ]') AS found FROM review_phrases)),
classed AS (
    SELECT *, token.regexp_replace('[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]', 'x', 'g').regexp_replace('\p{Lu}', 'X', 'g')
                   .regexp_replace('\pN', 'd', 'g') AS classes
    FROM tokens)
SELECT phrase_id, token_no, token,
       regexp_replace(classes, '(xxxx)x+|(XXXX)X+|(dddd)d+|(____)_+', '\1\2\3\4', 'g') AS shape,
       regexp_full_match(token, '\pL+') AS is_alpha, coalesce(is_stop, false) AS is_stop
FROM classed LEFT JOIN vocabulary ON word = lower(token)
"""

DOCUMENT_TERM_WEIGHTS = r"""
WITH terms AS (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+'))) AS term FROM documents),
counted AS (
    SELECT doc_id, term, count(*) AS occurrences, count(*) OVER (PARTITION BY term) AS document_count
    FROM terms GROUP BY doc_id, term),
weighed AS (
    SELECT *, occurrences * (1 + ln((1 + (SELECT count(DISTINCT doc_id) FROM terms)) / (1 + document_count))) AS raw
    FROM counted)
SELECT * EXCLUDE raw, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight,
    row_number() OVER (PARTITION BY doc_id ORDER BY raw DESC, term) AS term_rank
FROM weighed"""
