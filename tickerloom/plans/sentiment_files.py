"""File-to-file sentiment jobs. Each reads a CSV file or directory with a header and writes to a fixed path.

``line_breaks`` enables multiline CSV fields. Disabling it lets Spark split a large file across tasks.
"""

from pyspark.sql import SparkSession

from tickerloom.operators.sentiment import Lexicon
from tickerloom.operators.tone import SCORE_COLUMN, daily_sentiment
from tickerloom.schemas import KEY_COLUMNS
from tickerloom.sources.exports import write_export
from tickerloom.sources.formats import WriteResult
from tickerloom.sources.outside import read_csv


def score_news_file(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    lexicon: Lexicon,
    text_column: str = "headline",
    score_column: str = SCORE_COLUMN,
    *,
    line_breaks: bool = True,
) -> WriteResult:
    """Copy a news file, adding a sentiment score column and leaving existing values unchanged."""
    return write_export(
        lexicon.score(
            read_csv(spark, source_path, line_breaks), text_column, score_column
        ),
        target_path,
    )


def aggregate_scored_file(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    score_column: str = SCORE_COLUMN,
    *,
    line_breaks: bool = True,
) -> WriteResult:
    """Aggregate a file of scored articles and write daily mean sentiment, sorted by ticker and date."""
    return write_export(
        daily_sentiment(
            read_csv(spark, source_path, line_breaks), score_column
        ).orderBy(KEY_COLUMNS),
        target_path,
    )
