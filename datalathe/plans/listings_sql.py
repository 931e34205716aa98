"""DuckDB SQL for the product listing queries. Similarity joins compare every pair that shares a token."""


def _words(text: str) -> str:
    return rf"list_sort(list_distinct([lower(w) FOR w IN regexp_extract_all(coalesce({text}, ''), '[\pL\pN_]+')]))"


def _jaccard(column: str) -> str:
    left = _words(f"one.{column}")
    right = _words(f"other.{column}")
    return f"coalesce(len(list_intersect({left}, {right})) / nullif(len(list_distinct({left} || {right})), 0), 0)"


def _candidate_pairs_sql(condition: str) -> str:
    return f"""(
    WITH sets AS (SELECT *, {_words("concat_ws(' ', title, manufacturer)")} AS tokens FROM product_listings),
    postings AS (SELECT listing_id, shop, unnest(tokens) AS token FROM sets),
    met AS (
        SELECT one.listing_id AS id1, other.listing_id AS id2, count(*) AS common
        FROM postings AS one JOIN postings AS other USING (token) WHERE {condition} GROUP BY 1, 2)
    SELECT id1, id2, one.tokens AS tokens1, other.tokens AS tokens2, one.true_product = other.true_product AS is_true,
           common / (len(one.tokens) + len(other.tokens) - common) AS jaccard
    FROM met JOIN sets AS one ON id1 = one.listing_id JOIN sets AS other ON id2 = other.listing_id)"""


_CROSS_SHOP_PAIRS = _candidate_pairs_sql("one.shop = 'a' AND other.shop = 'b'")
_SELF_JOIN_PAIRS = _candidate_pairs_sql("one.listing_id < other.listing_id")

CATALOG_SIMILARITY_JOIN = f"SELECT id1, id2, tokens1, tokens2, jaccard FROM {_CROSS_SHOP_PAIRS} WHERE jaccard >= 0.5"

CATALOG_MATCH_QUALITY = f"""
WITH products AS (
    SELECT count(*) FILTER (shop = 'a') * count(*) FILTER (shop = 'b') AS pairs
    FROM product_listings WHERE true_product IS NOT NULL GROUP BY true_product),
counts AS (
    SELECT count(*) AS found_pairs, (SELECT coalesce(sum(pairs), 0)::BIGINT FROM products) AS true_pairs,
           count(*) FILTER (is_true) AS correct_pairs
    FROM {_CROSS_SHOP_PAIRS} WHERE jaccard >= 0.5)
SELECT *, if(found_pairs = 0, 0, correct_pairs / found_pairs) AS match_precision,
       if(true_pairs = 0, 0, correct_pairs / true_pairs) AS match_recall,
       if(correct_pairs = 0, 0, 2 * match_precision * match_recall / (match_precision + match_recall)) AS f_measure
FROM counts
"""

LISTING_SIMILAR_PAIRS = f"""
SELECT id1, id2, jaccard, row_number() OVER (ORDER BY jaccard DESC, id1, id2) AS pair_rank
FROM {_SELF_JOIN_PAIRS} WHERE jaccard >= 0.5
"""

# DuckDB's levenshtein operates on bytes, so first map each pair's characters to a single-byte alphabet.
LISTING_PAIR_FEATURES = f"""
WITH pairs AS (
    SELECT id1, id2, {_jaccard("title")} AS title_jaccard, {_jaccard("manufacturer")} AS manufacturer_jaccard,
           {_jaccard("description")} AS description_jaccard, one.price AS price1, other.price AS price2,
           regexp_extract_all(lower(one.title), '(?s).') AS a, regexp_extract_all(lower(other.title), '(?s).') AS b
    FROM {_SELF_JOIN_PAIRS} JOIN product_listings AS one ON id1 = one.listing_id
    JOIN product_listings AS other ON id2 = other.listing_id WHERE jaccard >= 0.5),
renamed AS (
    SELECT *, array_to_string([chr(list_position(alphabet, c)) FOR c IN a], '') AS plain_a,
           array_to_string([chr(list_position(alphabet, c)) FOR c IN b], '') AS plain_b
    FROM (SELECT *, list_sort(list_distinct(a || b)) AS alphabet FROM pairs))
SELECT id1, id2, title_jaccard, manufacturer_jaccard, description_jaccard,
       if(len(a) > 0 AND len(b) > 0, 1 - levenshtein(plain_a, plain_b) / greatest(len(a), len(b)), 0) AS title_edit,
       if(isfinite(price1) AND isfinite(price2) AND least(price1, price2) > 0,
          least(price1, price2) / greatest(price1, price2), 0) AS price_ratio
FROM renamed
"""

LISTING_TOP_REVIEWED = """
SELECT shop, category, listing_id, title, rating, review_count, count(*) OVER (PARTITION BY shop, category) AS listings
FROM product_listings WHERE category IS NOT NULL AND review_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shop, category ORDER BY review_count DESC, listing_id) = 1
"""

LISTING_TITLE_LOOKUP = """
WITH named AS (SELECT *, trim(lower(title), ' ') AS name FROM product_listings)
SELECT name, count(listing_id) AS hits,
       coalesce(list(listing_id ORDER BY listing_id) FILTER (listing_id IS NOT NULL), []) AS listing_ids,
       first(rating ORDER BY review_count DESC NULLS LAST, listing_id) AS rating,
       first(price ORDER BY review_count DESC NULLS LAST, listing_id) AS price
FROM (SELECT DISTINCT name FROM named WHERE shop = 'a' AND name <> '')
LEFT JOIN (SELECT * FROM named WHERE shop = 'b') USING (name) GROUP BY name
"""
