"""Tests for user-defined aggregates and the UDTF that extracts text blocks and links from HTML pages."""

import html
import operator
import re
from urllib.parse import urljoin

import numpy as np

from datalathe.operators.aggregates import Aggregate, amount_summary
from datalathe.operators.scraping import page_parts, with_page_parts
from datalathe.plans import geocoding, web_pages
from datalathe.runtime import session_settings
from tests.helpers import assert_rows, read_pandas

COUNT_DISTINCT = Aggregate(
    lambda values: set(values.to_pylist()), operator.or_, len, "INT"
)


def test_amount_summary_is_independent_of_partitioning(spark, table):
    amounts = np.random.default_rng(0).lognormal(12, 1, 600)
    rows = [
        ("hot" if i % 3 else None, i % 2, amount)
        for i, amount in enumerate(amounts.tolist())
    ]
    df = table(
        rows + [("none", 0, value) for value in (None, np.nan, 0.0)],
        "name STRING, side INT, amount DOUBLE",
    )
    single_partition_rows = (
        amount_summary()
        .per_group(df.coalesce(1), ["name", "side"], "amount", "summary")
        .collect()
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        multi_partition_rows = (
            amount_summary()
            .per_group(df.repartition(9), ["name", "side"], "amount", "summary")
            .collect()
        )
    assert_rows(multi_partition_rows, single_partition_rows, tolerance=0)

    expected = [("none", 0, (0, None, None))]
    for key in {row[:2] for row in rows}:
        group_amounts = np.sort([row[2] for row in rows if row[:2] == key])
        gini = (
            abs(group_amounts[:, None] - group_amounts).mean()
            / group_amounts.mean()
            / 2
        )
        expected.append(
            (
                *key,
                (
                    len(group_amounts),
                    group_amounts[
                        len(group_amounts) // 10 : -len(group_amounts) // 10
                    ].mean(),
                    gini,
                ),
            )
        )
    assert_rows(single_partition_rows, expected, tolerance=0.001)


def test_hot_key_is_pre_aggregated_within_each_partition(spark):
    batch_sizes_agg = Aggregate(
        lambda values: [len(values)], operator.add, sorted, "ARRAY<INT>"
    )
    skewed_df = spark.range(8000, numPartitions=8).selectExpr("'hot' AS cell", "id")
    assert_rows(
        batch_sizes_agg.per_group(skewed_df, ["cell"], "id", "sizes"),
        [("hot", [1000] * 8)],
    )
    assert_rows(
        COUNT_DISTINCT.per_group(skewed_df, [], skewed_df.id % 5, "kinds"), [(5,)]
    )
    assert (
        COUNT_DISTINCT.per_group(skewed_df.limit(0), ["cell"], "id", "kinds").collect()
        == []
    )


def test_sale_price_matrix_accepts_custom_aggregate(table):
    sales = [(0.0, 0.0, 5), (0.1, 0.0, 5), (0.0, 0.1, 7), (1.0, 1.0, 9)]
    matrix_df = geocoding.sale_price_matrix(
        table(sales, "lon DOUBLE, lat DOUBLE, conveyance_price LONG"), 2, COUNT_DISTINCT
    )
    assert_rows(matrix_df.select("row_no", "prices"), [(1, [None, 1]), (2, [2, None])])


def test_inequality_map_cells_match_price_heatmap(spark, small_tables):
    inequality_df = geocoding.property_price_inequality_map(spark, small_tables)
    joined_pdf = inequality_df.join(
        geocoding.property_price_heatmap(spark, small_tables),
        ["lon_bin", "lat_bin"],
        "full",
    ).toPandas()
    single_property_pdf = joined_pdf.query("properties == priced == 1")
    assert (
        joined_pdf.priced <= joined_pdf.properties
    ).all() and joined_pdf.gini.dropna().between(0, 1).all()
    assert len(single_property_pdf) and np.allclose(
        single_property_pdf.trimmed_mean, single_property_pdf.mean_price, rtol=0.001
    )


def test_page_links_and_blocks_match_regex_reference(spark, small_tables):
    def extract_visible_text(markup: str) -> str:
        return " ".join(
            html.unescape(re.sub("<[^>]*>", "", markup.replace("<br>", " "))).split()
        )

    expected = []
    for page in read_pandas(small_tables, "pages").itertuples():
        markup = re.sub("(?s)<!--.*?-->|<(script|style)>.*?</\\1>", "", page.html)
        blocks = filter(
            None,
            map(extract_visible_text, re.split(r"<(?!/?(?:a|b|br)\b)[^>]*>", markup)),
        )
        expected += [
            (page.page_id, "text", i, text, None) for i, text in enumerate(blocks)
        ]
        links = enumerate(re.findall('(?s)<a href="([^"]*)">(.*?)</a>', markup))
        expected += [
            (
                page.page_id,
                "link",
                i,
                extract_visible_text(inner_html),
                urljoin(page.url, extract_visible_text(href)),
            )
            for i, (href, inner_html) in links
        ]
    assert_rows(
        web_pages.page_links_and_blocks(spark, small_tables).drop("tag"), expected
    )


def test_page_parts_handles_malformed_and_null_pages_in_lateral_join_and_sql(
    spark, table
):
    markup = "<base href=/b/>top<div>one <i>two</i><p>x<a href='c?d=1&amp;e'>y</a></p>end<a>z</a><a href='//['></div>"
    pages_df = table(
        [(1, "http://a.example/", markup), (2, None, None)],
        "id INT, url STRING, html STRING",
    )
    blocks = [("", "top"), ("div", "one two"), ("p", "xy"), ("div", "endz")]
    expected = [(1, "text", i, *block, None) for i, block in enumerate(blocks)]
    expected += [
        (1, "link", 0, "a", "y", "http://a.example/b/c?d=1&e"),
        (1, "link", 1, "a", "", "//["),
    ]
    assert_rows(with_page_parts(pages_df).drop("url"), expected)
    spark.udtf.register("page_parts", page_parts())
    assert_rows(
        spark.sql(
            "SELECT id, part.* FROM {pages}, LATERAL page_parts(url, html) part",
            pages=pages_df,
        ),
        expected,
    )
