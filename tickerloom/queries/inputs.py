"""Input table access and run dates for the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.ml.artifacts import load_forest
from tickerloom.ml.forest import Forest
from tickerloom.operators.features import FeatureSet, build_features
from tickerloom.operators.gold import normalize_gold
from tickerloom.operators.sentiment import Lexicon
from tickerloom.plans.ingest import Feeds
from tickerloom.settings import DateWindow
from tickerloom.sources import files
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import create_scratch_folder
from tickerloom.sources.tables import read_table, stream_table, get_table_path

TODAY = date(2026, 3, 13)
APPEND_DAYS = 7
LOOKBACK_WINDOW = DateWindow.ending(TODAY)
APPEND_WINDOW = DateWindow.ending(TODAY, APPEND_DAYS)

# Maps each lake table to the input table that can seed it.
_SEED_TABLES = {"market": "market_raw", "news": "news_raw", "gold": "gold_history"}


class Inputs:
    """Loader for the input tables in a directory and the derived data that queries share."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(self.spark, self.data_dir, name)

    def lake(self, *tables_to_seed: str, dataset: str | None = None) -> Lake:
        """Create a scratch lake, seeding the named tables (``market``, ``news``, ``gold``) if their inputs exist."""
        seed_dfs = {
            name: self.table(source)
            for name, source in _SEED_TABLES.items()
            if name in tables_to_seed
            and files.exists(self.spark, get_table_path(self.data_dir, source))
        }
        return Lake(
            self.spark,
            create_scratch_folder(self.spark, "lake"),
            dataset=dataset,
            **seed_dfs
        )

    def feeds(self, with_watchlist: bool = False) -> Feeds:
        """Load the vendor responses and, optionally, the watchlist."""
        watchlist_df = self.table("watchlist") if with_watchlist else None
        return Feeds(self.table("market_pulls"), self.table("news_pulls"), watchlist_df)

    def lexicon(self) -> Lexicon:
        """Load the lexicon used for sentiment scoring."""
        return Lexicon.of(self.table("lexicon"), self.table("lexicon_modifiers"))

    def gold(self, start_date: date | None = None) -> DataFrame:
        """Return the normalized gold history, optionally filtered to rows on or after ``start_date``."""
        gold_df = normalize_gold(self.table("gold_history"))
        return (
            gold_df
            if start_date is None
            else gold_df.filter(gold_df["date"] >= start_date)
        )

    def features(self, lexicon: Lexicon | None = None) -> FeatureSet:
        """Build features from the full gold history."""
        return build_features(self.gold(), lexicon or self.lexicon())

    def forest_path(self) -> str:
        """Return the path to the deployed model."""
        return get_table_path(self.data_dir, "forest_nodes")

    def forest(self) -> Forest:
        """Load the deployed model."""
        return load_forest(self.spark, self.forest_path())
