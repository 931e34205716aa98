"""Schemas and readers for the input tables of the built-in analyses."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from datalathe.functions.columns import quoted
from datalathe.sources.delimited import read_header_names, read_csv

COVER_MEASURES = [
    "elevation",
    "aspect",
    "slope",
    "water_distance",
    "water_height",
    "road_distance",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "fire_distance",
]
COVER_FEATURES = [
    *COVER_MEASURES,
    *(f"wilderness_{n}" for n in range(1, 5)),
    *(f"soil_{n}" for n in range(1, 41)),
]

# Timestamps are stored as UTC wall-clock times. TIMESTAMP_NTZ keeps their calendar fields independent of the session
# time zone; TIMESTAMP reads the same values as instants, which event-time windows require.
SCHEMAS = {
    "connection_log": "conn_id BIGINT, ts TIMESTAMP, server_name STRING, features STRING",
    "corpus_sentences": """
        sentence_id BIGINT, split_name STRING, sentence STRING,
        annotation ARRAY<STRUCT<token STRING, lemma STRING, pos STRING, head_no INT, dependency STRING>>""",
    "customer": "c_custkey BIGINT",
    "documents": "doc_id BIGINT, text STRING, source STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE",
    "faculty_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "forest_cover": ", ".join(
        [
            "cell_id BIGINT",
            *(f"{name} INT" for name in COVER_FEATURES),
            "cover_type INT",
        ]
    ),
    "labels": "doc_id BIGINT, toxic INT",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
    "network_edges": "src BIGINT, dst BIGINT, network STRING",
    "order_products": """
        order_product_id BIGINT, order_id BIGINT, user_id BIGINT, order_time TIMESTAMP_NTZ, product_name STRING,
        aisle_id BIGINT, department STRING, reordered INT""",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderdate TIMESTAMP_NTZ",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "part": "p_partkey BIGINT, p_brand STRING",
    "photo_network": """
        layer_no BIGINT, shape ARRAY<INT>, weights ARRAY<FLOAT>, biases ARRAY<FLOAT>, class_names ARRAY<STRING>""",
    "photos": "photo_id BIGINT, split_name STRING, class_name STRING, content BINARY",
    "postal_lines": "line_no BIGINT, record_bytes BINARY",
    "product_listings": """
        listing_id BIGINT, shop STRING, title STRING, manufacturer STRING, description STRING, category STRING,
        price DOUBLE, rating DOUBLE, review_count INT, true_product BIGINT""",
    "property_tax": """
        folio_id BIGINT, legal_type STRING, zoning_district STRING, street_name STRING, property_postal_code STRING,
        narrative_legal STRING, current_land_value BIGINT, current_improvement_value BIGINT,
        previous_land_value BIGINT, previous_improvement_value BIGINT, year_built INT, big_improvement_year INT,
        floor_area DOUBLE, lot_area DOUBLE, conveyance_price BIGINT""",
    "review_phrases": "phrase_id BIGINT, split_name STRING, phrase STRING, sentiment INT",
    "search_log": "line_no BIGINT, json_line STRING",
    "study_subjects": """
        person_id BIGINT, treat INT, age INT, educ INT, black INT, hispan INT, married INT, nodegree INT,
        re74 DOUBLE, re75 DOUBLE, re78 DOUBLE, sex STRING, credit_good INT, height DOUBLE, weight DOUBLE""",
    "vocabulary": """
        word STRING, token_id BIGINT, embedding ARRAY<FLOAT>, valence DOUBLE, is_stop BOOLEAN, entity_type STRING""",
}
# Tables whose string columns contain line breaks. These are the only tables whose delimited files are not splittable.
MULTILINE_TABLES = {"documents", "faculty_pages", "pages", "property_tax"}


def is_parquet(path: str) -> bool:
    """Return whether a file or directory ends in ``.parquet``. Jobs read any other path in their own text format."""
    return path.rstrip("/").endswith(".parquet")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a Parquet table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_records(
    spark: SparkSession,
    path: str,
    schema: str = "",
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read Parquet or delimited text with a header. ``schema`` is optional for Parquet and required otherwise."""
    if is_parquet(path):
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if not schema:
        raise ValueError(f"declare the schema of {path}")
    return read_csv(spark, path, schema, separator, multiline)


def read_numeric_records(
    spark: SparkSession,
    path: str,
    id_type: str = "bigint",
    numeric_cols: Collection[str] | None = None,
) -> DataFrame:
    """Read Parquet, or CSV whose first column is an ID.

    The other CSV columns are read as doubles. If ``numeric_cols`` is given, those not listed are read as strings.
    """
    if is_parquet(path):
        return spark.read.parquet(path)
    id_col, *value_cols = read_header_names(spark, path)
    ddl_fields = (
        f"{quoted(name)} {'DOUBLE' if numeric_cols is None or name in numeric_cols else 'STRING'}"
        for name in value_cols
    )
    return read_csv(
        spark, path, ", ".join([f"{quoted(id_col)} {id_type}", *ddl_fields])
    )


def read_table(
    spark: SparkSession, path: str, table_name: str, separator: str = ","
) -> DataFrame:
    """Read a table from Parquet or delimited text with a header, using its schema in ``SCHEMAS``."""
    return read_records(
        spark,
        path,
        SCHEMAS[table_name],
        separator,
        multiline=table_name in MULTILINE_TABLES,
    )


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table by name from a directory of Parquet tables."""
    return read_table(spark, table_path(data_dir, table_name), table_name)
