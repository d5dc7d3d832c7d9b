"""Read only the date range of a stored panel that incoming bars can affect.

Fills and labels depend on a ticker's previous and next non-null values, which may be any number of days away.
An extents table bounds the search by tracking each ticker's first and last date and which columns have ever
been non-null.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tickerloom.settings import DateWindow
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import StoredTable

# Covers a long weekend. The margin grows exponentially until it includes every ticker's adjacent values.
_INITIAL_MARGIN_DAYS = 4
_MARGIN_GROWTH_FACTOR = 4


class AdjacentBarLookup:
    """Looks up the bars adjacent to those in ``changed_df`` in a date-partitioned table.

    Create it before modifying the table, and call :meth:`settle` afterwards. If the table was modified in any other
    way, one full scan refreshes the extents table. Extents never shrink, so when a revision removes a value, the
    lookup still covers every row that was filled from it.
    """

    def __init__(
        self, table: StoredTable, changed_df: DataFrame, columns: Sequence[str]
    ):
        self.table, self.columns = table, list(columns)
        self._stored = StoredTable(table.spark, f"{table.path}/extents")
        extents_df = self._extent_of_each(changed_df).withColumn(
            "touched", col("first_date")
        )
        if self._stored.exists():
            extents_df = extents_df.unionByName(
                self._stored.read(), allowMissingColumns=True
            )
        if table.exists() and self._stored.state().tag != str(table.state().version):
            extents_df = extents_df.unionByName(
                self._extent_of_each(table.read()), allowMissingColumns=True
            )
        merged_df = extents_df.groupBy("ticker").agg(
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
            expr("min(touched) AS first_touched"),
            expr("max(touched) AS last_touched"),
            *(expr(f"max(has_{name}) AS has_{name}") for name in self.columns),
        )
        self._extents = materialize(merged_df, "extents")

    def rows(self) -> DataFrame:
        """Read the changed tickers' rows, extending the changed range to each column's previous and next value.

        The result includes each ticker's ``first_touched`` and ``last_touched`` dates, and a ``from_start`` flag
        indicating that the ticker has no earlier rows.
        """
        extents_df = self._extents.filter("first_touched IS NOT NULL")
        bound_exprs = [
            "min(first_date)",
            "min(first_touched)",
            "max(last_touched)",
            "max(last_date)",
        ]
        min_date, start, end, max_date = extents_df.selectExpr(bound_exprs).first()
        if min_date is None:
            return self._with_spans(self.table.read().limit(0), extents_df, None)
        margin = timedelta(days=_INITIAL_MARGIN_DAYS)
        while True:
            window = DateWindow(
                start - min(margin, start - min_date), end + min(margin, max_date - end)
            )
            df = self.table.read(window)
            if window == DateWindow(min_date, max_date) or self._is_enough(
                df, extents_df, window
            ):
                return self._with_spans(df, extents_df, window.start)
            margin *= _MARGIN_GROWTH_FACTOR

    def settle(self) -> None:
        """Save the extents for the next update, tagged with the table version they describe."""
        self._stored.replace(
            self._extents.drop("first_touched", "last_touched"),
            str(self.table.state().version),
        )

    def _extent_of_each(self, df: DataFrame) -> DataFrame:
        not_null_exprs = (f"{name} IS NOT NULL AS has_{name}" for name in self.columns)
        return df.selectExpr(
            "ticker", "date AS first_date", "date AS last_date", *not_null_exprs
        )

    def _is_enough(
        self, df: DataFrame, extents_df: DataFrame, window: DateWindow
    ) -> bool:
        bounds_df = df.groupBy("ticker").agg(
            *(
                expr(
                    f"{agg_func}(date) FILTER (WHERE {name} IS NOT NULL) AS {agg_func}_{name}"
                )
                for name in self.columns
                for agg_func in ("min", "max")
            )
        )
        lookback_sql = " AND ".join(
            f"(NOT has_{name} OR min_{name} < first_touched)" for name in self.columns
        )
        lookahead_sql = " AND ".join(
            f"(NOT has_{name} OR max_{name} > last_touched)" for name in self.columns
        )
        is_covered = (window.holds("first_date") | expr(lookback_sql)) & (
            window.holds("last_date") | expr(lookahead_sql)
        )
        return (
            extents_df.join(bounds_df, "ticker", "left")
            .filter(~is_covered.eqNullSafe(True))
            .isEmpty()
        )

    @staticmethod
    def _with_spans(
        df: DataFrame, extents_df: DataFrame, start: date | None
    ) -> DataFrame:
        from_start = (col("first_date") >= lit(start)).alias("from_start")
        return df.join(
            extents_df.select("ticker", "first_touched", "last_touched", from_start),
            "ticker",
        )
