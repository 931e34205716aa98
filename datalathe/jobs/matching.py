"""Entity resolution and deduplication jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from datalathe.jobs.output import Output, Report, collect_first_row
from datalathe.operators.entity_resolution import (
    LabelGroundTruth,
    PairGroundTruth,
    fit_active_learning_matcher,
)
from datalathe.operators.similarity import jaccard_join, token_sets, token_sharing_pairs
from datalathe.plans.listings import (
    MATCH_COLUMNS,
    PAIR_FEATURES,
    THRESHOLD,
    count_pairs_by_filter_stage,
    build_active_learning_pool,
    get_product_labels,
    rank_pairs,
    similar_listings,
    with_pair_features,
)
from datalathe.sources.delimited import read_csv
from datalathe.sources.json_files import read_json_pairs
from datalathe.sources.tables import SCHEMAS, read_records, read_table


def match_catalogs(
    spark: SparkSession,
    out: Output,
    *,
    left: str,
    right: str,
    left_schema: str = SCHEMAS["product_listings"],
    right_schema: str = SCHEMAS["product_listings"],
    left_columns: Sequence[str] = MATCH_COLUMNS,
    right_columns: Sequence[str] = MATCH_COLUMNS,
    threshold: float = THRESHOLD,
    true_matches: str = "",
    write_candidates: bool = False,
) -> Report:
    """Join two CSV catalogs, each with its id column first, on the Jaccard similarity of their token sets.

    ``true_matches`` is a CSV file of ground truth id pairs to evaluate against. ``write_candidates`` also writes every
    pair that shares a token, which can produce a very large output.
    """
    left_df = read_records(spark, left, left_schema)
    right_df = read_records(spark, right, right_schema)
    token_dfs = token_sets(left_df, left_df.columns[0], left_columns), token_sets(
        right_df, right_df.columns[0], right_columns
    )
    pairs_df = out.table("pairs", jaccard_join(*token_dfs, threshold))
    report = count_pairs_by_filter_stage(*token_dfs, pairs_df.count())
    if write_candidates:
        out.table("candidates", token_sharing_pairs(*token_dfs))
    if true_matches:
        ground_truth = PairGroundTruth(
            read_csv(spark, true_matches, pairs_df.select("id1", "id2").schema)
        )
        report |= collect_first_row(ground_truth.quality(pairs_df))
    return report


def find_similar_listings(
    spark: SparkSession, out: Output, *, listings: str, threshold: float = THRESHOLD
) -> Report:
    """Rank all similar pairs within one table of listings, and compute features for each pair."""
    listings_df = read_table(spark, listings, "product_listings")
    pairs_df = out.table(
        "pairs",
        with_pair_features(
            rank_pairs(similar_listings(listings_df, threshold)), listings_df
        ),
    )
    listing_count = listings_df.count()
    scores_df = pairs_df.select("id1", "id2", "jaccard", "pair_rank")
    return {
        "all_pairs": listing_count * (listing_count - 1) // 2,
        "similar_pairs": pairs_df.count(),
        "most_similar": collect_first_row(scores_df.orderBy("pair_rank")),
        "least_similar": collect_first_row(scores_df.orderBy(desc("pair_rank"))),
    }


def dedupe_listings(
    spark: SparkSession,
    out: Output,
    *,
    listings: str,
    true_matches: str = "",
    threshold: float = THRESHOLD,
    questions: int = 5,
) -> Report:
    """Identify duplicates among similar listings with active learning, and evaluate against the full ground truth.

    Labels come from ``true_matches``, a JSON list of id pairs, or default to the listings' ``true_product`` column.
    """
    listings_df = read_table(spark, listings, "product_listings")
    if true_matches:
        ground_truth = PairGroundTruth(
            read_json_pairs(spark, true_matches), unordered=True
        )
    else:
        ground_truth = LabelGroundTruth(get_product_labels(listings_df))
    pool_df = build_active_learning_pool(
        with_pair_features(similar_listings(listings_df, threshold), listings_df)
    )
    model, pairs_df = fit_active_learning_matcher(
        pool_df, ground_truth.are_matches, questions=questions
    )
    if model:
        coefficients = dict(zip(["jaccard", *PAIR_FEATURES], model.coefficients))
        out.json("model", {"intercept": model.intercept, "coefficients": coefficients})
    return collect_first_row(
        ground_truth.quality(out.table("pairs", pairs_df).filter("is_match"))
    )
