"""Faculty member extraction and age estimation from crawled university department pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from datalathe.functions.html import Element
from datalathe.functions.text import earliest_year, trim_to_null
from datalathe.operators.joins import lookup_join
from datalathe.operators.profiling import normal_quantiles, value_counts
from datalathe.operators.scraping import scrape_latest
from datalathe.operators.significance import normality_test
from datalathe.runtime import checkpoint
from datalathe.sources.tables import load_table

CRAWL_YEAR = 2021
MIN_DEGREE_YEAR = 1900
AGE_AT_FIRST_DEGREE = 23


def extract_directory_members(pages: DataFrame) -> DataFrame:
    """Return one row per card on each directory page: name, rank, area, and absolute profile and homepage URLs."""
    directories = pages.filter(col("url").endswith("/people/faculty.html"))
    cards_schema = "ARRAY<STRUCT<heading: STRING, area: STRING, profile: STRING, homepage: STRING>>"
    cards = scrape_latest(directories, _parse_member_cards, cards_schema).select(
        "url", posexplode("content").alias("place", "card")
    )
    return cards.select(
        "url",
        (col("place") + 1).alias("card_no"),
        trim_to_null(substring_index("card.heading", ",", 1)).alias("name"),
        trim_to_null(regexp_extract("card.heading", ",(.*)", 1)).alias("rank"),
        trim_to_null(col("card.area")).alias("area"),
        _resolve_url(col("card.profile")).alias("profile"),
        _resolve_url(col("card.homepage")).alias("homepage"),
    )


def graduation_years(pages: DataFrame, crawl_year: int = CRAWL_YEAR) -> DataFrame:
    """Return one row per profile page with the name, earliest degree year and age estimated from that year."""
    profiles = pages.filter(col("url").contains("/people/faculty/"))
    graduates = scrape_latest(
        profiles, _parse_profile, "STRUCT<name: STRING, degrees: STRING>"
    ).select(
        "url",
        trim_to_null(col("content.name")).alias("name"),
        earliest_year(col("content.degrees"), MIN_DEGREE_YEAR, crawl_year).alias(
            "gradyear"
        ),
    )
    return graduates.withColumn(
        "age", crawl_year + AGE_AT_FIRST_DEGREE - col("gradyear")
    )


def look_up_members(wanted: DataFrame, pages: DataFrame) -> DataFrame:
    """Count directory ``hits`` for each ``site`` and ``name`` in ``wanted``, and add the first match's rank and area.

    Names are matched and returned normalised: lowercase, no leading 'dr. ', and 'last, first' as 'first last'.
    """
    name_without_title = regexp_replace(lower("name"), r"^dr\. ", "")
    normalized = wanted.withColumn(
        "name", regexp_replace(name_without_title, "^(.*?), (.*)$", "$2 $1")
    )
    cards = extract_directory_members(pages).groupBy(
        _site_url(), lower("name").alias("name")
    )
    members = cards.agg(
        count("*").alias("hits"),
        F.min(struct("url", "card_no", "rank", "area")).alias("first"),
    )
    joined = lookup_join(normalized, members, ["site", "name"]).fillna({"hits": 0})
    return joined.select(*wanted.columns, "hits", "first.rank", "first.area")


def age_normality(graduates: DataFrame) -> DataFrame:
    """Run a Kolmogorov-Smirnov normality test on the estimated ages."""
    return normality_test(graduates, "age").withColumnsRenamed(
        {"mean_value": "mean_age", "std_value": "std_age"}
    )


def faculty_directory_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the members listed in the latest fetch of each department's directory."""
    return extract_directory_members(load_table(spark, data_dir, "faculty_pages"))


def faculty_member_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name on each profile page in the same department's directory."""
    pages = load_table(spark, data_dir, "faculty_pages")
    people = checkpoint(graduation_years(pages).select("url", _site_url(), "name"))
    return look_up_members(people.filter("name IS NOT NULL"), pages)


def faculty_rank_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of members per rank (case-insensitive), including a row for null ranks."""
    ranks = checkpoint(
        faculty_directory_extract(spark, data_dir).select(lower("rank").alias("rank"))
    )
    return value_counts(ranks, "rank").withColumnsRenamed(
        {"row_count": "members", "row_share": "member_share"}
    )


def faculty_graduation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's earliest graduation year and estimated age from the latest fetch of their profile."""
    return graduation_years(load_table(spark, data_dir, "faculty_pages"))


def faculty_age_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the members' estimated ages follow a normal distribution."""
    return age_normality(faculty_graduation_years(spark, data_dir))


def faculty_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the members' age quantiles with those of a normal distribution (Q-Q) to show where they diverge."""
    return normal_quantiles(faculty_graduation_years(spark, data_dir), "age")


def _parse_member_cards(page: Element) -> list[tuple]:
    def find_link(card: Element, text_prefix: str) -> str | None:
        return next(
            (
                a.attributes.get("href")
                for a in card.find_all("a")
                if a.text.lower().startswith(text_prefix)
            ),
            None,
        )

    return [
        (
            card.first_text("h4"),
            card.first_text(css_class="area"),
            find_link(card, "profile"),
            find_link(card, "home"),
        )
        for card in page.find_all("div", "person")
    ]


def _parse_profile(page: Element) -> tuple[str, str]:
    degrees = (
        item.text
        for section in page.find_all(css_class="education")
        for item in section.find_all("li")
    )
    return page.first_text("h1"), "\n".join(degrees)


def _site_url() -> Column:
    return substring_index("url", "/people/", 1).alias("site")


def _resolve_url(href: Column) -> Column:
    origin = regexp_extract("url", "^[^/]*//[^/?#]*", 0)
    return when(href.startswith("/"), concat(origin, href)).when(href != "", href)
