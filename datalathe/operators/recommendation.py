"""Recommendations from a low-rank model of who bought what (Cremonesi, Koren and Turrin 2010).

The items' factors are the leading singular vectors of the purchase matrix, found by subspace iteration. Both halves of
a step are sums over purchases, so an item that everyone buys, or a user who buys everything, is pre-aggregated in every
task. There is one model at any size, and only a small matrix of inner products reaches the application.

To pick the best, items are put on shelves in order of their vectors' length. Every user searches the first shelf, and
then only those whose longest vector could still beat the user's picks (Teflioudi, Gemulla and Mykytiuk 2015).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    sequence,
    transform,
    try_divide,
    zip_with,
)

from datalathe.functions.columns import array_literal
from datalathe.functions.hashing import random_uniform
from datalathe.functions.vectors import top_k_per_row, row_blocks, to_matrix
from datalathe.operators.joins import Lookup, apply_to_tiles, lookup_join, tile
from datalathe.operators.ordering import top_per_group, with_position
from datalathe.runtime import checkpoint, scratch_table, default_partition_count

ITEMS_PER_SHELF = 2048
ROWS_PER_TILE = 4096
# An item's purchases are weighed by this power of their number, so that the bestsellers don't take up every factor.
POPULARITY_POWER = -0.25
SCORE_DECIMALS = 9
_LENGTH = "sqrt(aggregate(vector, 0D, (total, value) -> total + value * value))"


def recommend_new_items(
    interactions: DataFrame,
    user: str,
    item: str,
    count: int = 10,
    rank: int = 16,
    iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """For every user, the ``count`` best items that they have not had, as ``pick_no``, the item and its ``score``.

    Interactions count once per user and item, and every user weighs the same. Ties go to the first item by name.
    """
    pairs = checkpoint(
        interactions.select(user, item).dropna().distinct().toDF("user", "item")
    )
    described = with_position(pairs.groupBy("item").count(), ["item"])
    weighed = described.selectExpr(
        "item", "position AS item_no", f"pow(count, {POPULARITY_POWER}) AS weight"
    )
    items = Lookup(weighed, ["item"])
    if not items.row_count:
        return pairs.selectExpr("user", "0", "item", "0D").toDF(
            user, "pick_no", item, "score"
        )
    purchases = scratch_table(items.attach_to(pairs).drop("item"))

    def spread(
        vectors: DataFrame, source: str, target: list[str], aggregate: str
    ) -> DataFrame:
        parts = ", ".join(
            f"{aggregate}(weight * vector[{place}])" for place in range(rank)
        )
        weighed = lookup_join(purchases, vectors.select(source, "vector"), [source])
        return weighed.groupBy(*target).agg(expr(f"array({parts}) AS vector"))

    draws = transform(
        sequence(lit(1), lit(rank)),
        lambda place: random_uniform("item", place, seed=seed) - 0.5,
    )
    factors = items.table.withColumn("vector", draws)
    for _ in range(iterations):
        tastes = spread(factors, "item_no", ["user"], "avg")
        factors = _orthonormalize(
            checkpoint(spread(tastes, "user", ["item_no", "weight"], "sum")), rank
        )
    tastes = checkpoint(spread(factors, "item_no", ["user"], "avg"))
    appeals = factors.selectExpr(
        "item_no", "transform(vector, value -> value / weight) AS vector"
    )
    picks = items.keyed_by(["item_no"]).attach_to(
        _top_unseen_items(tastes, appeals, purchases, count)
    )
    return picks.select("user", "pick_no", "item", "score").toDF(
        user, "pick_no", item, "score"
    )


def _orthonormalize(factors: DataFrame, rank: int) -> DataFrame:
    """The factors, mixed so that they are orthonormal over the items. Directions that they don't span become zero."""
    products = array(
        *(F.sum(col("col") * col("vector")[place]) for place in range(rank))
    )
    rows = (
        factors.select("vector", posexplode("vector"))
        .groupBy("pos")
        .agg(products)
        .collect()
    )
    sizes, directions = np.linalg.eigh([row for _, row in sorted(rows)])
    spanned = sizes > 1e-12 * sizes.max()
    mixing = directions[:, spanned] / np.sqrt(sizes[spanned]) @ directions[:, spanned].T

    def mixed(shares: Column) -> Column:
        return F.aggregate(
            zip_with(shares, "vector", lambda a, b: a * b), lit(0.0), lambda a, b: a + b
        )

    return factors.withColumn(
        "vector", transform(array_literal(mixing.tolist(), "array<double>"), mixed)
    )


def _top_unseen_items(
    tastes: DataFrame, appeals: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Each user's exact ``count`` highest inner products with items that they have not bought."""
    ordered = with_position(
        appeals.selectExpr("*", f"{_LENGTH} AS length"), [desc("length"), "item_no"]
    )
    stock = ordered.selectExpr(
        "item_no", "vector", "length", f"int(position DIV {ITEMS_PER_SHELF}) AS shelf"
    )
    longest = [
        length for _, length in sorted(stock.groupBy("shelf").max("length").collect())
    ]
    shelved = lookup_join(purchases, stock.select("item_no", "shelf"), ["item_no"])
    owned = checkpoint(
        shelved.groupBy("user", "shelf").agg(collect_list("item_no").alias("owned"))
    )
    schema = tastes.selectExpr(
        "user", "bigint(NULL) AS item_no", "double(NULL) AS score"
    ).schema

    def search(visits: DataFrame) -> DataFrame:
        visits = checkpoint(visits.join(owned, ["user", "shelf"], "left"))
        goods = stock.selectExpr("shelf", "item_no", "vector AS appeal")
        tiles = tile(
            visits,
            goods,
            ["shelf"],
            ("user", "item_no"),
            ROWS_PER_TILE,
            default_partition_count(visits.sparkSession),
        )
        return apply_to_tiles(
            tiles, lambda users, items: _search_tile(users, items, count), schema
        )

    def best(candidates: DataFrame) -> DataFrame:
        return top_per_group(
            candidates, ["user"], [desc("score"), "item_no"], count, "pick_no"
        )

    first = checkpoint(best(search(tastes.withColumn("shelf", lit(0)))))
    asking = tastes.join(
        first.filter(col("pick_no") == count).select("user", "score"), "user", "left"
    )
    needed = coalesce(
        try_divide(col("score") - 10.0**-SCORE_DECIMALS, expr(_LENGTH)), lit(-1.0)
    )
    promising = F.filter(
        array_literal(longest, "double"), lambda length: length >= col("needed")
    )
    visits = asking.withColumn("needed", needed).select(
        "user", "vector", posexplode(promising)
    )
    return best(
        first.drop("pick_no").union(
            search(visits.filter("pos > 0").selectExpr("user", "vector", "pos shelf"))
        )
    )


def _search_tile(users: pa.Table, items: pa.Table, count: int) -> pa.Table:
    found = [
        pa.table(
            {
                "user": users["user"][:0],
                "item_no": items["item_no"][:0],
                "score": np.zeros(0),
            }
        )
    ]
    if not len(items):
        return found[0]
    items = items.sort_by("item_no")
    numbers = items["item_no"].to_numpy()
    appeals = to_matrix(items["appeal"])
    for block in (users[rows] for rows in row_blocks(len(users), len(items))):
        scores = np.round(to_matrix(block["vector"]) @ appeals.T, SCORE_DECIMALS)
        owned = block["owned"].combine_chunks()
        owners = owned.value_parent_indices().to_numpy()
        bought = owned.flatten().to_numpy()
        is_here = np.isin(bought, numbers)
        scores[owners[is_here], np.searchsorted(numbers, bought[is_here])] = -np.inf
        rows, columns = top_k_per_row(scores, count)
        picks = {
            "user": block["user"].take(rows),
            "item_no": numbers[columns],
            "score": scores[rows, columns],
        }
        found.append(pa.table(picks).filter(np.isfinite(picks["score"])))
    return pa.concat_tables(found)
