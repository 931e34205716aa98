"""Deep feature synthesis (Kanter and Veeramachaneni 2015): aggregates stacked along an entity set's relationships.

A feature is a lightweight definition with a descriptive name, such as ``STD(orders.NUM_UNIQUE(lines.aisle_id))``. All
features of a relationship are computed together, so the number of shuffles scales with relationships rather than
features. Child rows are normally shuffled by parent key and aggregated in one step. The few hot keys with too many
child rows for that are split off and aggregated in stages.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    expr,
    hour,
    lit,
    minute,
    month,
    weekday,
    when,
)

from datalathe.functions.columns import as_column, quoted
from datalathe.operators.entity_sets import EntitySet, Relationship
from datalathe.operators.joins import Lookup, find_hot_keys, lookup_join
from datalathe.operators.quantiles import quantiles, unpivot_numeric_columns
from datalathe.runtime import checkpoint, default_partition_count

TRANSFORMS = {
    "day": dayofmonth,
    "weekday": weekday,
    "month": month,
    "hour": hour,
    "minute": minute,
}
# All aggregates ignore nulls. "mode" breaks ties by the lowest value, and "std" is the sample standard deviation.
PLAIN_AGGREGATES = {
    "count": "count({})",
    "sum": "sum({})",
    "total": "nvl(sum({}), 0)",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "min": "min({})",
    "max": "max({})",
}
# Spark's built-in median builds a hash map per group, which is far more expensive than sorting a small group.
_SORTED = "sort_array(collect_list(nanvl(double({0}), NULL)))"
# These aggregates buffer each group's values in memory.
GATHERING_AGGREGATES = {
    "num_unique": "bigint(size(collect_set({})))",
    "mode": "mode({}, true)",
    "median": f"(get({_SORTED}, int((size({_SORTED}) - 1) / 2)) + get({_SORTED}, int(size({_SORTED}) / 2))) / 2",
}
# Equivalent aggregates for hot keys, computed from value counts (``_occurrences``).
COUNTED_AGGREGATES = {
    "num_unique": "count({0})",
    "mode": "min_by({0}, struct(-_occurrences, {0})) FILTER (WHERE {0} IS NOT NULL)",
}
AGGREGATES = PLAIN_AGGREGATES | GATHERING_AGGREGATES
ZERO_WITHOUT_CHILDREN = {"count", "total", "num_unique"}
# A parent key with more child rows than this is a hot key, and its rows are never shuffled into a single task.
CROWDED_PARENT = 200_000


@dataclass(frozen=True)
class Attribute:
    """A column of the entity's own table."""

    name: str


@dataclass(frozen=True)
class Transform:
    """One of the ``TRANSFORMS``, applied to another feature of the same entity."""

    primitive: str
    base: "Feature"

    def __post_init__(self):
        if self.primitive not in TRANSFORMS:
            raise ValueError(
                f"unknown transform {self.primitive!r}; choose from {sorted(TRANSFORMS)}"
            )

    @property
    def name(self) -> str:
        return f"{self.primitive.upper()}({self.base.name})"


@dataclass(frozen=True)
class Equals:
    """An indicator that is 1 if another feature of the same entity equals ``value``, and 0 otherwise."""

    base: "Feature"
    value: str | int

    @property
    def name(self) -> str:
        return f"{self.base.name} = {self.value}"


@dataclass(frozen=True)
class Aggregate:
    """One of the ``AGGREGATES``, applied to a feature of a child entity, or to its rows if ``base`` is omitted."""

    primitive: str
    child: str
    base: "Feature | None" = None

    def __post_init__(self):
        if self.primitive not in AGGREGATES:
            raise ValueError(
                f"unknown aggregate {self.primitive!r}; choose from {sorted(AGGREGATES)}"
            )

    @property
    def name(self) -> str:
        return f"{self.primitive.upper()}({self.child}{f'.{self.base.name}' if self.base else ''})"


@dataclass(frozen=True)
class Inherited:
    """A feature of the entity's parent, copied to each child."""

    parent: str
    base: "Feature"

    @property
    def name(self) -> str:
        return f"{self.parent}.{self.base.name}"


Feature = Attribute | Transform | Equals | Aggregate | Inherited


def synthesize_deep_features(
    relationships: Sequence[Relationship],
    target: str,
    seeds: dict[str, Sequence[Feature]],
    primitives: Sequence[str],
) -> list[Feature]:
    """Return the target's seed features, plus each primitive applied to every deep feature of its child entities.

    ``seeds`` maps each entity to its initial numeric features. Aggregates are stacked recursively, with no depth limit.
    """
    features = list(seeds.get(target, ()))
    for rel in relationships:
        if rel.parent == target:
            child_features = synthesize_deep_features(
                relationships, rel.child, seeds, primitives
            )
            features += [
                Aggregate(primitive, rel.child, base)
                for primitive in primitives
                for base in child_features
            ]
    return list(dict.fromkeys(features))


def feature_matrix(
    entities: EntitySet, target: str, key: Sequence[str], features: Iterable[Feature]
) -> DataFrame:
    """Return one row per ``target`` row, with its ``key`` columns and one column named after each feature."""
    features = [
        feature for feature in dict.fromkeys(features) if feature.name not in key
    ]
    roots = list(dict.fromkeys(map(_root_feature, features)))
    rows = entities.tables.get(target)
    for child in dict.fromkeys(
        root.child for root in roots if isinstance(root, Aggregate)
    ):
        aggregates = [
            root
            for root in roots
            if isinstance(root, Aggregate) and root.child == child
        ]
        rows = _with_aggregates(rows, entities, target, aggregates)
    if rows is None:
        raise ValueError(
            f"{target!r} has no table, so it needs an aggregate of its children to find its rows"
        )
    for parent in dict.fromkeys(
        root.parent for root in roots if isinstance(root, Inherited)
    ):
        inherited = [
            root
            for root in roots
            if isinstance(root, Inherited) and root.parent == parent
        ]
        rows = _with_inherited(rows, entities, target, inherited)
    return rows.select(
        *key, *(_value(feature).alias(feature.name) for feature in features)
    )


def flat_feature_matrix(
    entities: EntitySet,
    target: str,
    key: Sequence[str],
    features: Iterable[Feature],
    distinct: bool = False,
) -> DataFrame:
    """Compute :func:`feature_matrix` from one denormalised table that contains all ancestor keys, such as order lines.

    ``key`` must be part of every relationship, so a single shuffle on it covers all aggregation levels, as well as
    deduplication if ``distinct`` is set. Only hot keys fall back to the general path. Rows with null keys are dropped.
    """
    ((name, table),), features = entities.tables.items(), list(features)
    rows = _drop_null_keys(
        table, [column for rel in entities.relationships for column in rel.child_key]
    )

    def build_matrix(df: DataFrame, is_grouped: bool) -> DataFrame:
        df = df.distinct() if distinct else df
        tables = {name: df if is_grouped else checkpoint(df)}
        return feature_matrix(
            EntitySet(tables, entities.relationships, is_grouped), target, key, features
        )

    hot_keys = _find_hot_parent_keys(rows, key)
    if not hot_keys.row_count:
        return build_matrix(_repartition_by_key(rows, key), is_grouped=True)
    non_skewed_df = build_matrix(
        _repartition_by_key(hot_keys.attach_to(rows, "left_anti"), key), is_grouped=True
    )
    return non_skewed_df.union(
        build_matrix(hot_keys.attach_to(rows, "left_semi"), is_grouped=False)
    )


def _root_feature(feature: Feature) -> Feature:
    return (
        _root_feature(feature.base)
        if isinstance(feature, Transform | Equals)
        else feature
    )


def _value(feature: Feature) -> Column:
    if isinstance(feature, Transform):
        return TRANSFORMS[feature.primitive](_value(feature.base))
    if isinstance(feature, Equals):
        return _value(feature.base).eqNullSafe(feature.value).cast("int")
    if isinstance(feature, Aggregate) and feature.primitive in ZERO_WITHOUT_CHILDREN:
        return coalesce(as_column(feature.name), lit(0))
    return as_column(feature.name)


def _with_aggregates(
    rows: DataFrame | None, entities: EntitySet, parent: str, wanted: list[Aggregate]
) -> DataFrame:
    rel = entities.relationship(parent, wanted[0].child)
    # If the child entity has no table, add a count over its own children so that its rows can be derived from them.
    base_features = [agg.base for agg in wanted if agg.base] + [
        Aggregate("count", child_rel.child)
        for child_rel in entities.relationships
        if child_rel.parent == rel.child and rel.child not in entities.tables
    ]
    children = _drop_null_keys(
        feature_matrix(entities, rel.child, rel.child_key, base_features), rel.child_key
    )
    aggregated = _aggregate_children(children, entities, rel, wanted)
    aggregated = aggregated.withColumnsRenamed(dict(zip(rel.child_key, rel.parent_key)))
    return (
        aggregated
        if rows is None
        else rows.join(aggregated, list(rel.parent_key), "left")
    )


def _with_inherited(
    rows: DataFrame, entities: EntitySet, child: str, wanted: list[Inherited]
) -> DataFrame:
    rel = entities.relationship(wanted[0].parent, child)
    parents = feature_matrix(
        entities, rel.parent, rel.parent_key, [feature.base for feature in wanted]
    ).select(
        *(
            col(parent_col).alias(child_col)
            for parent_col, child_col in zip(rel.parent_key, rel.child_key)
        ),
        *(as_column(feature.base.name).alias(feature.name) for feature in wanted),
    )
    return lookup_join(rows, parents, rel.child_key)


def _aggregate_children(
    children: DataFrame, entities: EntitySet, rel: Relationship, wanted: list[Aggregate]
) -> DataFrame:
    """Aggregate child rows by parent key, returning one row per parent that has children."""
    key = list(rel.child_key)
    agg_exprs = _aggregate_expressions(AGGREGATES, wanted)
    if entities.is_grouped or all(agg.primitive in PLAIN_AGGREGATES for agg in wanted):
        return children.groupBy(*key).agg(*agg_exprs)
    # Detect hot keys on the child's source table to avoid computing its features.
    table = entities.tables.get(rel.child)
    if table is None:
        table = children = checkpoint(children)
    hot_keys = _find_hot_parent_keys(table, key)
    if not hot_keys.row_count:
        return _repartition_by_key(children, key).groupBy(*key).agg(*agg_exprs)
    if children is not table and not set(children.columns) <= set(table.columns):
        children = checkpoint(children)
    non_skewed_df = (
        _repartition_by_key(hot_keys.attach_to(children, "left_anti"), key)
        .groupBy(*key)
        .agg(*agg_exprs)
    )
    return non_skewed_df.unionByName(
        _aggregate_skewed_children(
            hot_keys.attach_to(children, "left_semi"), key, wanted
        )
    )


def _aggregate_skewed_children(
    children: DataFrame, key: list[str], wanted: list[Aggregate]
) -> DataFrame:
    """Aggregate groups of any size to one row per parent using partial aggregates, value counts and range partitions."""
    results = [
        children.groupBy(*key).agg(
            count("*").alias("_children"),
            *_aggregate_expressions(PLAIN_AGGREGATES, wanted),
        )
    ]
    if count_based_exprs := _aggregate_expressions(COUNTED_AGGREGATES, wanted):
        names = dict.fromkeys(
            agg.base.name for agg in wanted if agg.primitive in COUNTED_AGGREGATES
        )
        columns = [as_column(name) for name in names]
        # Each column's grouping set has nulls in all other columns, so each aggregate sees only its own counts.
        grouped = children.groupingSets(
            [[*key, column] for column in columns], *key, *columns
        )
        results.append(
            grouped.agg(count("*").alias("_occurrences"))
            .groupBy(*key)
            .agg(*count_based_exprs)
        )
    if medians := {
        agg.base.name: agg.name for agg in wanted if agg.primitive == "median"
    }:
        unpivoted = unpivot_numeric_columns(children, list(medians), keep=key)
        pivot_exprs = (
            F.max(when(col("column_name") == base, col("p50"))).alias(name)
            for base, name in medians.items()
        )
        results.append(
            quantiles(unpivoted, "value", {"p50": 0.5}, [*key, "column_name"])
            .groupBy(*key)
            .agg(*pivot_exprs)
        )
    return reduce(lambda acc, df: acc.join(df, key, "left"), results).drop("_children")


def _aggregate_expressions(
    templates: Mapping[str, str], wanted: list[Aggregate]
) -> list[Column]:
    """Build an expression for each requested aggregate that has a SQL template in ``templates``."""
    return [
        expr(
            f"{templates[agg.primitive].format(quoted(agg.base.name) if agg.base else 1)} AS {quoted(agg.name)}"
        )
        for agg in wanted
        if agg.primitive in templates
    ]


def _drop_null_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column.

    Unlike ``dropna``, this filter is optimised away when redundant, which lets branches of the plan reuse a shuffle.
    """
    return rows.filter(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in key))


def _find_hot_parent_keys(children: DataFrame, key: Sequence[str]) -> Lookup:
    return Lookup(
        find_hot_keys(children, key, CROWDED_PARENT).select(*key).dropna(), key
    )


def _repartition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition the raw rows by key, since partial aggregation of small, scattered groups would shuffle more data."""
    return rows.repartition(default_partition_count(rows.sparkSession), *key)
