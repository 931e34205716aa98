"""Entity matching, deduplication and lookup queries for product listings from two online shops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lower,
    max_by,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    trim,
)

from datalathe.functions.numeric import min_max_ratio
from datalathe.functions.text import edit_similarity, jaccard, word_set
from datalathe.operators.entity_resolution import (
    LabelGroundTruth,
    fit_active_learning_matcher,
    with_records,
)
from datalathe.operators.joins import Lookup
from datalathe.operators.ordering import with_rank
from datalathe.operators.similarity import (
    count_token_sharing_pairs,
    jaccard_join,
    jaccard_self_join,
    similar_sets,
    token_sets,
)
from datalathe.runtime import checkpoint, create_literal_table, default_partition_count
from datalathe.sources.tables import load_table

ID_BITS_PER_PIECE = 20
MATCH_COLUMNS = ("title", "manufacturer")
COMPARED_TEXTS = ("title", "manufacturer", "description")
PAIR_FEATURES = [
    *(f"{text}_jaccard" for text in COMPARED_TEXTS),
    "title_edit",
    "price_ratio",
]
THRESHOLD = 0.5


def count_pairs_by_filter_stage(
    left: DataFrame, right: DataFrame, similar_pairs: int
) -> dict[str, int]:
    """Return the total, candidate (sharing a token) and similar pair counts for two tables of token sets."""
    all_pairs = left.count() * right.count()
    candidate_pairs = min(
        max(count_token_sharing_pairs(left, right), similar_pairs), all_pairs
    )
    return {
        "all_pairs": all_pairs,
        "candidate_pairs": candidate_pairs,
        "similar_pairs": similar_pairs,
    }


def similar_listings(listings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``id1``, ``id2`` and ``jaccard`` for similar listing pairs, both within and across shops."""
    tokens = token_sets(listings, "listing_id", MATCH_COLUMNS)
    return jaccard_self_join(tokens, threshold).select("id1", "id2", "jaccard")


def rank_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``pair_rank``, ordered by descending Jaccard similarity."""
    return with_rank(pairs, "pair_rank", [desc("jaccard"), "id1", "id2"])


def with_pair_features(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the ``PAIR_FEATURES`` columns, each in [0, 1]. Text is tokenized once per listing, not once per pair."""
    # Pass tokens through the joins as space-delimited strings, which take far fewer bytes than arrays.
    token_cols = (
        array_join(word_set(text), " ").alias(f"{text}_words")
        for text in COMPARED_TEXTS
    )
    records = listings.select("listing_id", "title", "price", *token_cols)
    left, right = col("record1"), col("record2")
    # Edit distance is CPU-heavy relative to its input size, so repartition evenly before the joins widen the rows.
    repartitioned = pairs.repartition(
        default_partition_count(pairs.sparkSession), "id1", "id2"
    )
    return with_records(repartitioned, records, "listing_id").select(
        *pairs.columns,
        *(
            jaccard(_split_words(left, text), _split_words(right, text)).alias(
                f"{text}_jaccard"
            )
            for text in COMPARED_TEXTS
        ),
        edit_similarity(left["title"], right["title"]).alias("title_edit"),
        min_max_ratio(left["price"], right["price"]).alias("price_ratio"),
    )


def build_active_learning_pool(pair_features: DataFrame) -> DataFrame:
    """Convert pair features to the active learner's input schema."""
    features = array("jaccard", *PAIR_FEATURES)
    return pair_features.select(
        "id1", "id2", col("jaccard").alias("similarity"), features.alias("features")
    )


def get_product_labels(listings: DataFrame) -> DataFrame:
    """Return each listing's ground-truth product label, as ``id`` and ``entity``."""
    return listings.selectExpr("listing_id AS id", "true_product AS entity")


def catalog_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listings from shops 'a' and 'b' whose title and manufacturer tokens have Jaccard similarity >= 0.5."""
    return jaccard_join(*_load_shop_token_sets(spark, data_dir), THRESHOLD)


def catalog_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F-measure of the cross-shop similarity join against the ground-truth labels."""
    # Listings with identical token sets are indistinguishable to the join, so use the token set as the id.
    columns = word_set(*MATCH_COLUMNS).alias("id"), col("true_product").alias("entity")
    shops = [
        checkpoint(shop.select(*columns))
        for shop in _load_shop_listings(spark, data_dir)
    ]
    matches = similar_sets(
        *(shop.selectExpr("id AS tokens") for shop in shops), THRESHOLD
    )
    return LabelGroundTruth(*shops).quality(
        matches.selectExpr("tokens1 AS id1", "tokens2 AS id2")
    )


def catalog_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cross-shop pairs in total, after token blocking and after the similarity filter."""
    shop_tokens = [
        checkpoint(tokens) for tokens in _load_shop_token_sets(spark, data_dir)
    ]
    (similar_pairs,) = (
        similar_sets(*shop_tokens, THRESHOLD).agg(F.sum("record_pairs")).first()
    )
    counts = count_pairs_by_filter_stage(*shop_tokens, similar_pairs or 0)
    return create_literal_table(
        spark, [tuple(counts.values())], ", ".join(f"{name} BIGINT" for name in counts)
    )


def listing_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all similar listing pairs as deduplication candidates, ranked by descending similarity."""
    return rank_pairs(similar_listings(_load_listings(spark, data_dir)))


def listing_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute matching features for each similar pair: token Jaccard scores, title edit similarity and price ratio."""
    listings = _load_listings(spark, data_dir)
    return with_pair_features(similar_listings(listings), listings).drop("jaccard")


def active_learning_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each similar pair's duplicate probability using active learning with only 15 ground-truth labels."""
    listings = _load_listings(spark, data_dir)
    pool = build_active_learning_pool(
        with_pair_features(similar_listings(listings), listings)
    )
    return fit_active_learning_matcher(
        pool, LabelGroundTruth(get_product_labels(listings)).are_matches
    ).pairs


def listing_top_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most reviewed listing per shop and category, breaking ties by lowest id."""
    reviewed = _load_listings(spark, data_dir).dropna(
        subset=["category", "review_count"]
    )
    top_listings = reviewed.groupBy("shop", "category").agg(
        _most_reviewed_agg("listing_id", "title", "rating", "review_count").alias(
            "top"
        ),
        count("*").alias("listings"),
    )
    return top_listings.select("shop", "category", "top.*", "listings")


def listing_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each shop 'a' title in shop 'b'; return its matches and the most reviewed match's rating and price."""
    join_key = trim(lower("title"))
    shop_a, shop_b = (
        shop.withColumn("name", join_key).filter("name != ''")
        for shop in _load_shop_listings(spark, data_dir)
    )
    lookup = Lookup(shop_a.select("name").distinct(), ["name"])
    # Sort matches within id-range buckets, so a hot key's final aggregation only concatenates presorted arrays.
    buckets = lookup.attach_to(shop_b, "left_semi").groupBy(
        "name", shiftright("listing_id", ID_BITS_PER_PIECE)
    )
    buckets = buckets.agg(
        sort_array(collect_list("listing_id")).alias("ids"),
        _most_reviewed_agg("listing_id", "review_count", "rating", "price").alias(
            "top"
        ),
    )
    matches = (
        buckets.select("name", "ids", "top.*")
        .groupBy("name")
        .agg(
            F.sum(size("ids")).alias("hits"),
            flatten(sort_array(collect_list("ids"))).alias("ids"),
            _most_reviewed_agg("rating", "price").alias("top"),
        )
    )
    ids = coalesce("ids", array().cast("array<bigint>")).alias("listing_ids")
    return (
        lookup.table.join(matches, "name", "left")
        .fillna({"hits": 0})
        .select("name", "hits", ids, "top.*")
    )


def _split_words(record: Column, text: str) -> Column:
    """Split the space-delimited tokens of the given text field into an array."""
    return array_remove(split(record[f"{text}_words"], " "), "")


def _most_reviewed_agg(*columns: str) -> Column:
    """Build an aggregate of the most reviewed listing's ``columns``. Null counts rank last; the lowest id wins ties."""
    return max_by(struct(*columns), struct("review_count", bitwise_not("listing_id")))


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "product_listings")


def _load_shop_listings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        _load_listings(spark, data_dir).filter(col("shop") == shop)
        for shop in ("a", "b")
    ]


def _load_shop_token_sets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        token_sets(shop, "listing_id", MATCH_COLUMNS)
        for shop in _load_shop_listings(spark, data_dir)
    ]
