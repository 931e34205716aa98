"""Site-independent text and link extraction from crawled web pages."""

from pyspark.sql import DataFrame, SparkSession

from datalathe.operators.scraping import with_page_parts
from datalathe.runtime import repartition_small_scan
from datalathe.sources.tables import load_table


def page_links_and_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text blocks and links from each page, using a table function in a lateral join."""
    return with_page_parts(
        repartition_small_scan(load_table(spark, data_dir, "pages"))
    ).drop("url")
