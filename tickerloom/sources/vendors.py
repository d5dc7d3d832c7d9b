"""Parse stored vendor responses ("pulls") into rows.

Parsing returns one row per pull with a ``failed`` flag and ``entries``, the raw bars or articles. A failed
pull has no entries, so it is excluded from the data but still appears in the failure reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.functions.binding import let, evaluate_once
from tickerloom.functions.json_text import json_object_sql, raw_json_items_sql
from tickerloom.functions.parsing import number, with_parsed_date
from tickerloom.functions.text import trim_sql
from tickerloom.schemas import BAR_VALUE_COLUMNS

_PULL_COLUMNS = ["pull_id", "ticker", "fetched_at"]
_ARTICLE_SCHEMA = "struct<title: string, url: string, publishedAt: string>"


def parse_market_pulls(pulls_df: DataFrame) -> DataFrame:
    """Resolve the columns of each price frame, ignoring order, case and surrounding whitespace.

    The date column is ``date``, falling back to ``datetime`` and then the first column. ``places`` holds each
    column's 1-based position, or 0 if it is missing. A frame with no bars or no value columns is marked as failed.
    """
    date_position_exprs = [
        f"nullif(array_position(names, '{name}'), 0)" for name in ("date", "datetime")
    ]
    bindings = {
        "names": f"transform(headings, heading -> replace(lower({trim_sql('get(heading, 0)')}), ' ', '_'))",
        "date_place": f"int(coalesce({', '.join(date_position_exprs)}, 1))",
        "other_names": "transform(names, (name, index) -> if(index + 1 = date_place, NULL, name))",
    }
    value_positions_sql = ", ".join(
        f"int(array_position(other_names, '{column}')) AS {column}"
        for column in BAR_VALUE_COLUMNS
    )
    has_values_sql = " OR ".join(f"places.{column} > 0" for column in BAR_VALUE_COLUMNS)
    return (
        pulls_df.withColumn(
            "places",
            evaluate_once(
                expr(
                    let(bindings, f"struct(date_place AS date, {value_positions_sql})")
                )
            ),
        )
        .withColumn(
            "failed", expr(f"(size(cells) > 0 AND ({has_values_sql})) IS NOT TRUE")
        )
        .selectExpr(
            *_PULL_COLUMNS, "failed", "if(failed, NULL, cells) AS entries", "places"
        )
    )


def extract_market_bars(parsed_df: DataFrame) -> DataFrame:
    """Return one typed bar per entry with a valid date. ``pos`` is its 0-based position in the frame."""
    raw_bars_df = parsed_df.selectExpr(
        "*", "posexplode_outer(entries) AS (pos, entry)"
    ).selectExpr(
        "pull_id",
        "pos",
        "ticker",
        *(
            f"get(entry, places.{name} - 1) AS {name}"
            for name in ["date", *BAR_VALUE_COLUMNS]
        ),
    )
    return (
        with_parsed_date(raw_bars_df)
        .filter("date IS NOT NULL")
        .withColumns({name: number(name) for name in BAR_VALUE_COLUMNS})
    )


def parse_news_pulls(pulls_df: DataFrame) -> DataFrame:
    """Parse each news payload, marking it as failed unless it is a complete JSON object with status ``ok``."""
    body_sql = json_object_sql(
        "payload", f"status: string, articles: array<{_ARTICLE_SCHEMA}>"
    )
    # A single non-object entry makes the parser reject the whole array, so fall back to parsing entries individually.
    entries_sql = raw_json_items_sql("from_json(payload, 'articles string').articles")
    articles_sql = f"transform({entries_sql}, it -> if(it RLIKE r'^\\s*[{{]', from_json(it, '{_ARTICLE_SCHEMA}'), NULL))"
    fallback_sql = f"if(from_json(payload, 'articles array<string>').articles IS NULL, NULL, {articles_sql})"
    return (
        pulls_df.withColumn("body", evaluate_once(expr(body_sql)))
        .withColumn("failed", expr("body.status IS DISTINCT FROM 'ok'"))
        .selectExpr(
            *_PULL_COLUMNS,
            "failed",
            f"if(failed, NULL, coalesce(body.articles, {fallback_sql})) AS entries",
        )
    )


def extract_news_articles(parsed_df: DataFrame) -> DataFrame:
    """Return one row per article with a title and a valid publication timestamp, converted to a UTC date."""
    articles_df = parsed_df.selectExpr(
        "*", "posexplode_outer(entries) AS (pos, entry)"
    ).selectExpr(
        "pull_id",
        "pos",
        "entry.publishedAt AS date",
        "ticker",
        "entry.title AS headline",
        "entry.url",
    )
    return with_parsed_date(articles_df, utc=True).filter(
        "headline IS NOT NULL AND date IS NOT NULL"
    )


def get_failed_pulls(parsed_df: DataFrame) -> DataFrame:
    """Return the pulls marked as failed."""
    return parsed_df.filter("failed").select(_PULL_COLUMNS)
