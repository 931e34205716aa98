"""Jobs that extract data from crawled web pages."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from datalathe.jobs.output import Output, Report, collect_first_row
from datalathe.operators.scraping import with_page_parts
from datalathe.plans import faculty
from datalathe.runtime import create_literal_table
from datalathe.sources.tables import read_table


def scrape_faculty(
    spark: SparkSession,
    out: Output,
    *,
    pages: str,
    crawl_year: int = faculty.CRAWL_YEAR
) -> Report:
    """Extract faculty members and graduation years from a table of crawled pages, and write them as Parquet and CSV."""
    pages_df = read_table(spark, pages, "faculty_pages")
    members_df = out.table("members", faculty.extract_directory_members(pages_df))
    graduates_df = out.table(
        "graduation_years", faculty.graduation_years(pages_df, crawl_year)
    )
    out.csv("members", members_df)
    out.csv("graduation_years", graduates_df.select("name", "gradyear"))
    age_stats = collect_first_row(faculty.age_normality(graduates_df))
    return {
        "members": members_df.count(),
        "profiles": graduates_df.count(),
        "ages": age_stats,
    }


def look_up_member(
    spark: SparkSession, out: Output, *, pages: str, name: str, site: str
) -> Report:
    """Look up a faculty member in the directory pages of ``site``, the URL prefix before '/people/'."""
    site_pages_df = read_table(spark, pages, "faculty_pages").filter(
        col("url").startswith(site)
    )
    lookup_keys_df = create_literal_table(
        spark, [(site, name)], "site STRING, name STRING"
    )
    return collect_first_row(
        out.table("member", faculty.look_up_members(lookup_keys_df, site_pages_df))
    )


def split_pages(spark: SparkSession, out: Output, *, pages: str) -> Report:
    """Extract and write all visible text blocks and links from a table of pages (page_id, url, html)."""
    parts_df = out.table("parts", with_page_parts(read_table(spark, pages, "pages")))
    return collect_first_row(
        parts_df.selectExpr(
            "count_if(kind = 'text') AS text_blocks", "count_if(kind = 'link') AS links"
        )
    )
