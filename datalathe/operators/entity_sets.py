"""Define related tables and validate their referential integrity before feature engineering."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from datalathe.functions.columns import require_columns


@dataclass(frozen=True)
class Relationship:
    """A one-to-many relationship: ``child_key`` in ``child`` is a foreign key to ``parent_key`` in ``parent``."""

    parent: str
    parent_key: Sequence[str]
    child: str
    child_key: Sequence[str]


@dataclass(frozen=True)
class EntitySet:
    """Named tables and their relationships. A parent without a table is defined by its children's foreign keys.

    Set ``is_grouped`` only if the tables are partitioned by a column that is part of every key, and the rows for each
    value of that column fit in one task. Aggregations then need neither a shuffle nor hot key detection.
    """

    tables: Mapping[str, DataFrame]
    relationships: Sequence[Relationship]
    is_grouped: bool = False

    def __post_init__(self):
        parents = {rel.parent for rel in self.relationships}
        for rel in self.relationships:
            if rel.child not in self.tables and rel.child not in parents:
                raise ValueError(f"unknown table {rel.child!r}")
            if len(rel.parent_key) != len(rel.child_key):
                raise ValueError(
                    f"the keys of {rel.parent!r} and {rel.child!r} differ in length"
                )
            for name, key in ((rel.parent, rel.parent_key), (rel.child, rel.child_key)):
                if name in self.tables:
                    require_columns(self.tables[name], key)

    def relationship(self, parent: str, child: str) -> Relationship:
        """Return the declared relationship between two entities."""
        for rel in self.relationships:
            if (rel.parent, rel.child) == (parent, child):
                return rel
        raise ValueError(f"no relationship makes {parent!r} the parent of {child!r}")

    def validate(self) -> DataFrame:
        """Return row counts and integrity violations for each relationship between two tables.

        ``is_valid`` is true if there are no duplicate parent keys or orphaned child rows. Both sides are counted per
        key in a single aggregation, which avoids a join that hot keys could skew.
        """
        relationships = [
            rel
            for rel in self.relationships
            if {rel.parent, rel.child} <= set(self.tables)
        ]
        if not relationships:
            raise ValueError("no relationship has tables on both sides")
        return reduce(DataFrame.unionByName, map(self._violations, relationships))

    def _violations(self, rel: Relationship) -> DataFrame:
        def select_keys(table: str, key: Sequence[str], is_parent: bool) -> DataFrame:
            no_nulls = reduce(
                lambda left, right: left & right,
                (col(name).isNotNull() for name in key),
            )
            parts = struct(
                *(col(name).alias(f"part_{i}") for i, name in enumerate(key))
            )
            return self.tables[table].select(
                when(no_nulls, parts).alias("key"), lit(is_parent).alias("is_parent")
            )

        all_keys = select_keys(rel.parent, rel.parent_key, True).union(
            select_keys(rel.child, rel.child_key, False)
        )
        key_counts = all_keys.groupBy("key").agg(
            expr("count_if(is_parent) AS parents"),
            expr("count_if(NOT is_parent) AS children"),
        )
        summary = key_counts.selectExpr(
            "nvl(sum(parents), 0) AS parent_rows",
            "nvl(sum(children), 0) AS child_rows",
            "count_if(parents > 1 AND key IS NOT NULL) AS repeated_parent_keys",
            "nvl(sum(children) FILTER (WHERE key IS NULL), 0) AS null_child_keys",
            "nvl(sum(children) FILTER (WHERE key IS NOT NULL AND parents = 0), 0) AS orphan_children",
            "nvl(sum(parents) FILTER (WHERE key IS NULL OR children = 0), 0) AS childless_parents",
        )
        return summary.select(
            lit(rel.parent).alias("parent_table"),
            lit(rel.child).alias("child_table"),
            "*",
            expr("repeated_parent_keys = 0 AND orphan_children = 0 AS is_valid"),
        )
