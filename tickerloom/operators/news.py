"""Clean news articles and aggregate them into daily headline lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from tickerloom.functions.binding import evaluate_once
from tickerloom.functions.parsing import with_parsed_date
from tickerloom.functions.text import trim
from tickerloom.operators.market import PULL_ORDER
from tickerloom.operators.panel import assign_row_ids, require_columns, with_row_id
from tickerloom.schemas import HEADLINES, KEY_COLUMNS

ARTICLE_COLUMNS = ["date", "ticker", "headline", "url"]

# A sketch retains up to 2 ** 12 hashes. Counts are exact up to that size, with a 1.6% standard error above it.
_SKETCH_BITS = 12


def parse_article_dates(raw: DataFrame) -> DataFrame:
    """Parse each raw article's date in UTC. Unparseable dates become null."""
    require_columns(raw, [*KEY_COLUMNS, "headline"], "The news data")
    url = "url" if "url" in raw.columns else expr("string(NULL) AS url")
    return with_parsed_date(with_row_id(raw), utc=True).select(
        "row_id", "date", "ticker", "headline", url
    )


def clean_news(raw: DataFrame) -> DataFrame:
    """Drop articles with a null date, ticker or headline. Duplicates and blank headlines are kept."""
    return parse_article_dates(raw).filter(
        "ticker IS NOT NULL AND headline IS NOT NULL AND date IS NOT NULL"
    )


def assign_article_ids(
    fetched: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Assign vendor articles a ``row_id`` in fetch order, starting above the highest ID in ``stored``."""
    last_id = None if stored is None else stored.agg(F.max("row_id")).first()[0]
    first_id = 0 if last_id is None else last_id + 1
    return assign_row_ids(fetched, PULL_ORDER, first_id).select(
        "row_id", *ARTICLE_COLUMNS, *PULL_ORDER
    )


def append_news(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Append fetched articles to stored ones. Only fetched rows have a ``pull_id`` and ``pos``.

    Stored rows keep their ``row_id`` and are not shuffled. There is no deduplication, so duplicates accumulate.
    """
    stored = with_row_id(stored)
    return clean_news(stored).unionByName(
        assign_article_ids(fetched, stored), allowMissingColumns=True
    )


def compact_news(news: DataFrame) -> DataFrame:
    """Deduplicate articles, keeping the lowest ``row_id`` so that daily headline lists are unchanged."""
    return (
        news.groupBy(ARTICLE_COLUMNS)
        .agg(expr("min(row_id) AS row_id"), expr("count(*) AS copies"))
        .select("row_id", *ARTICLE_COLUMNS, "copies")
    )


def trim_headlines(news: DataFrame) -> DataFrame:
    """Trim headlines and drop articles whose headline is blank."""
    return news.withColumn("headline", evaluate_once(trim("headline"))).filter(
        "headline != ''"
    )


def deduplicate_headlines(news: DataFrame, order: str = "row_id") -> DataFrame:
    """Deduplicate trimmed, non-blank headlines per ticker and date, adding ``first_seen`` and ``deliveries``."""
    return (
        trim_headlines(news)
        .groupBy(*KEY_COLUMNS, "headline")
        .agg(expr(f"min({order}) AS first_seen"), expr("count(*) AS deliveries"))
    )


def merge_headlines(headlines: DataFrame) -> DataFrame:
    """Re-aggregate a union of :func:`deduplicate_headlines` results."""
    return headlines.groupBy(*KEY_COLUMNS, "headline").agg(
        expr("min(first_seen) AS first_seen"), expr("sum(deliveries) AS deliveries")
    )


def collect_headline_lists(headlines: DataFrame) -> DataFrame:
    """Collect distinct headlines into one list per ticker and date, ordered by ``first_seen``.

    The input is already deduplicated, so each aggregation buffer holds only the headlines in its output list.
    """
    return headlines.groupBy(KEY_COLUMNS).agg(
        expr(
            f"sort_array(collect_list(struct(first_seen, headline))).headline AS {HEADLINES}"
        ),
        expr("sum(deliveries) AS deliveries"),
    )


def build_daily_headlines(news: DataFrame) -> DataFrame:
    """Build one headline list per ticker and date from cleaned news."""
    return collect_headline_lists(deduplicate_headlines(news)).drop("deliveries")


def estimate_distinct(news: DataFrame) -> DataFrame:
    """Return each ticker's row count and approximate distinct counts of headlines and URLs.

    Theta sketches stay small for the many tickers with little news, and give the same estimate regardless of
    duplicates or partitioning.
    """
    # Sketches ignore empty strings. That suits blank headlines, but URLs are prefixed so that empty ones count.
    sketch_inputs = {
        "approx_headlines": trim("headline"),
        "approx_urls": concat(lit(":"), "url"),
    }
    estimates = [
        theta_sketch_estimate(theta_sketch_agg(column, _SKETCH_BITS)).alias(name)
        for name, column in sketch_inputs.items()
    ]
    return news.groupBy("ticker").agg(expr("count(*) AS n_rows"), *estimates)
