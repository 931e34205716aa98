"""Read graphs from plain edge lists and GraphML files."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    map_from_entries,
    raise_error,
    regexp_extract,
    try_element_at,
)
from pyspark.sql.types import StructType

from datalathe.runtime import collect_bounded

MAX_PROPERTIES = 10_000
_DATA_ELEMENTS = "data ARRAY<STRUCT<_key: STRING, _VALUE: STRING>>"


class PropertyGraph(NamedTuple):
    """A graph of ``vertices`` (column ``vertex``) and ``edges`` (``src``, ``dst``). Other columns are properties."""

    vertices: DataFrame
    edges: DataFrame


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read whitespace-separated ID pairs as ``src`` and ``dst``, skipping blank lines and '#' comments."""
    lines_df = spark.read.text(path).filter(~col("value").rlike(r"^\s*(#|$)"))

    def parse_vertex_id(group_index: int) -> Column:
        vertex_id = regexp_extract(
            "value", r"^\s*(-?\d+)\s+(-?\d+)(\s|$)", group_index
        ).try_cast("bigint")
        return coalesce(
            vertex_id, raise_error(concat(lit("not a pair of ids: "), "value"))
        )

    return lines_df.select(
        parse_vertex_id(1).alias("src"), parse_vertex_id(2).alias("dst")
    )


def read_graphml_properties(
    spark: SparkSession, path: str
) -> dict[str, dict[str, str]]:
    """Read GraphML property declarations, mapping property names to key IDs for each of 'node' and 'edge'."""
    keys_df = _read_xml_elements(
        spark, path, "key", "_id STRING, _for STRING, `_attr.name` STRING"
    ).distinct()
    properties = {"node": {}, "edge": {}}
    for key, domain, name in collect_bounded(
        keys_df, MAX_PROPERTIES, "GraphML properties"
    ):
        for element_type, keys_by_name in properties.items():
            if (
                domain in (element_type, "all", None)
                and keys_by_name.setdefault(name or key, key) != key
            ):
                raise ValueError(
                    f"the files give the {element_type} property {name!r} different keys"
                )
    return properties


def read_graphml(
    spark: SparkSession,
    path: str,
    vertex_schema: str,
    edge_schema: str,
    id_type: str = "string",
) -> PropertyGraph:
    """Read a graph with the properties listed in the two schemas. An edge and its nodes may be in different files."""
    keys = read_graphml_properties(spark, path)
    nodes_df = _read_xml_elements(spark, path, "node", f"_id STRING, {_DATA_ELEMENTS}")
    edges_df = _read_xml_elements(
        spark, path, "edge", f"_source STRING, _target STRING, {_DATA_ELEMENTS}"
    )
    return PropertyGraph(
        nodes_df.select(
            col("_id").cast(id_type).alias("vertex"),
            *_property_columns(vertex_schema, keys["node"]),
        ),
        edges_df.select(
            col("_source").cast(id_type).alias("src"),
            col("_target").cast(id_type).alias("dst"),
            *_property_columns(edge_schema, keys["edge"]),
        ),
    )


def _read_xml_elements(
    spark: SparkSession, path: str, tag: str, schema: str
) -> DataFrame:
    reader = spark.read.format("xml").schema(schema)
    return reader.options(
        rowTag=tag, ignoreSurroundingSpaces=False, mode="FAILFAST"
    ).load(path)


def _property_columns(schema: str, keys_by_name: Mapping[str, str]) -> list[Column]:
    values_by_key = map_from_entries("data")
    columns = []
    for field in StructType.fromDDL(schema) if schema else []:
        key = lit(keys_by_name.get(field.name, field.name))
        columns.append(
            try_element_at(values_by_key, key).cast(field.dataType).alias(field.name)
        )
    return columns
