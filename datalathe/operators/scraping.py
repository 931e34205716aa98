"""Record extraction from a table of fetched web pages."""

from collections.abc import Callable, Iterator
from typing import Any
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, udtf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from pyspark.sql.udtf import UserDefinedTableFunction

from datalathe.functions.html import Element, parse_html
from datalathe.operators.ordering import top_per_group
from datalathe.runtime import repartition_small_scan


def scrape_latest(
    pages: DataFrame, extract: Callable[[Element], Any], data_type: str
) -> DataFrame:
    """Apply ``extract`` to the latest successful fetch of each ``url`` and return the result as ``content``.

    ``pages`` has ``page_id``, ``url``, ``fetched_at`` and ``html``; ties are broken by highest ``page_id``. Parsing
    costs far more than shuffling, so fetches are deduplicated first, and each task shuffles only its latest per URL.
    """
    content_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(content_type)

    @arrow_udf(content_type)
    def extract_content(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract(parse_html(html.as_py())) for html in html_batch], arrow_type
        )

    fetched = repartition_small_scan(
        pages.where("html IS NOT NULL").select("url", "fetched_at", "page_id", "html")
    )
    latest = top_per_group(fetched, ["url"], [desc("fetched_at"), desc("page_id")], 1)
    return latest.select("url", extract_content("html").alias("content"))


def page_parts() -> UserDefinedTableFunction:
    """Create an Arrow-optimized UDTF that takes (url, html) and yields the page's visible text blocks and links.

    Each row has a ``kind`` ('text' or 'link'), a 0-based ``part_no`` within that kind, a ``tag``, its ``text`` and,
    for links, the absolute ``target`` URL. Null HTML yields no rows. Register the UDTF to use it from SQL::

        spark.udtf.register("page_parts", page_parts())
        spark.sql("SELECT page_id, target FROM pages, LATERAL page_parts(url, html) WHERE kind = 'link'")
    """
    schema = "kind STRING, part_no INT, tag STRING, text STRING, target STRING"
    return udtf(_PageParts, returnType=schema, useArrow=True).asDeterministic()


def with_page_parts(pages: DataFrame) -> DataFrame:
    """Lateral join each page to its :func:`page_parts` and drop ``html``. Pages with no parts are omitted."""
    return pages.lateralJoin(
        page_parts()(col("url").outer(), col("html").outer())
    ).drop("html")


class _PageParts:
    def eval(self, url: str | None, html: str | None) -> Iterator[tuple]:
        page = parse_html(html or "")
        for part_no, (tag, text) in enumerate(page.text_blocks()):
            yield "text", part_no, tag, text, None
        base_url = _resolve_url(
            url or "",
            next((el.attributes.get("href") for el in page.find_all("base")), None)
            or "",
        )
        links = (
            link
            for link in page.find_all("a")
            if link.attributes.get("href") is not None
        )
        for part_no, link in enumerate(links):
            yield "link", part_no, link.tag, link.text, _resolve_url(
                base_url, link.attributes["href"]
            )


def _resolve_url(base_url: str, href: str) -> str:
    """Resolve ``href`` against ``base_url``, returning it unchanged if it can't be resolved."""
    try:
        return urljoin(base_url, href.strip())
    except ValueError:
        return href
