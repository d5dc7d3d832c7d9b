"""Jobs that load, refresh, append to and export the gold table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.functions.json_text import decode_list, encode_list
from tickerloom.functions.parsing import read_date
from tickerloom.operators.gold import (
    build_gold,
    label_bars,
    merge_gold,
    normalize_gold,
    relabel_gold,
)
from tickerloom.operators.panel import require_columns
from tickerloom.plans.warehouse import UPSERT, LoadReport, write_rows
from tickerloom.schemas import (
    BAR_VALUE_COLUMNS,
    CHANGE_PCT,
    GOLD_COLUMNS,
    HEADLINES,
    KEY_COLUMNS,
    LABEL,
)
from tickerloom.settings import LOOKBACK_DAYS, DateWindow
from tickerloom.sources.exports import write_export
from tickerloom.sources.formats import WriteResult
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import materialize
from tickerloom.sources.series import AdjacentBarLookup
from tickerloom.sources.store import IdempotencyKey, StoredTable

_NUMBER_TYPES = {
    **dict.fromkeys([*BAR_VALUE_COLUMNS, CHANGE_PCT], "double"),
    LABEL: "int",
}

# Write tag indicating that the table has one row per (ticker, date) and up-to-date labels.
_LABELLED = "labelled"


def encode_gold(gold_df: DataFrame) -> DataFrame:
    """Convert rows to the gold table's fixed 11-column schema, serializing arrays as JSON strings."""
    require_columns(gold_df, KEY_COLUMNS, "The gold data")
    input_columns = gold_df.columns
    numeric_columns = [
        expr(
            f"cast({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
        )
        for name, data_type in _NUMBER_TYPES.items()
    ]
    return gold_df.select(
        read_date(gold_df).alias("date"),
        "ticker",
        encode_list(gold_df, HEADLINES).alias(HEADLINES),
        *numeric_columns,
    )


def decode_gold(encoded_df: DataFrame) -> DataFrame:
    """Select the gold columns from a stored table or export and deserialize the JSON arrays."""
    return encoded_df.select(GOLD_COLUMNS).withColumn(HEADLINES, decode_list(HEADLINES))


def read_gold(table: StoredTable) -> DataFrame:
    """Read the gold table and deserialize its JSON arrays."""
    return decode_gold(table.read())


def load_gold(
    lake: Lake, gold_df: DataFrame, mode: str | None = None, tag: str | None = None
) -> LoadReport:
    """Write rows to the gold table as is. Append mode does not merge or relabel them."""
    return write_rows(lake.gold, encode_gold(gold_df), mode, tag)


def export_gold(gold_df: DataFrame, path: str) -> WriteResult:
    """Overwrite the CSV export at ``path`` with gold rows. :func:`decode_gold` restores them losslessly."""
    return write_export(encode_gold(gold_df), path)


def build_gold_from_raw(lake: Lake, window: DateWindow) -> DataFrame:
    """Build gold rows for the window from the raw files. News may be empty, but market data is required."""
    market_df = lake.market.read()
    news_df = lake.news.read()
    if market_df.isEmpty():
        raise ValueError(f"The raw market file {lake.market.path} is empty")
    return build_gold(market_df, news_df, window)


def require_gold(lake: Lake) -> DataFrame:
    """Read the gold table, raising if it is empty because an append requires existing rows."""
    gold_df = lake.gold.read(numbered=True)
    if gold_df.isEmpty():
        raise FileNotFoundError(
            f"The gold table {lake.gold.path} is empty; refresh it before appending"
        )
    return gold_df


def ensure_labelled_gold(lake: Lake) -> DataFrame:
    """Read the gold table, first normalizing and relabelling it unless it is tagged as labelled."""
    if lake.gold.state().tag != _LABELLED:
        load_gold(
            lake,
            relabel_gold(normalize_gold(lake.gold.read(numbered=True))),
            tag=_LABELLED,
        )
    return lake.gold.read()


def upsert_gold(
    lake: Lake,
    updates_df: DataFrame,
    idempotency_key: IdempotencyKey | None = None,
    removed: DataFrame | None = None,
) -> LoadReport:
    """Upsert rows that have a close price into the labelled gold table and recompute the affected labels.

    Keys in ``removed`` are deleted unless they are also upserted. Only partitions around the affected dates
    are read, and only those containing a changed row are rewritten.
    """
    updates_df = materialize(encode_gold(updates_df), "new-gold")
    affected_df = updates_df.select(*KEY_COLUMNS, "close")
    if removed is not None:
        affected_df = affected_df.unionByName(
            removed.select(KEY_COLUMNS), allowMissingColumns=True
        )
    adjacent_lookup = AdjacentBarLookup(lake.gold, affected_df, ["close"])
    adjacent_df = adjacent_lookup.rows().join(affected_df, KEY_COLUMNS, "left_anti")
    closes_df = adjacent_df.selectExpr(
        *KEY_COLUMNS,
        "close",
        f"struct({CHANGE_PCT}, {LABEL}) AS old",
        "date < last_touched AS earlier",
    )
    labels_df = label_bars(
        closes_df.unionByName(
            updates_df.select(*KEY_COLUMNS, "close"), allowMissingColumns=True
        )
    )
    changed_labels_df = labels_df.filter(
        f"old IS NULL OR earlier AND old != struct({CHANGE_PCT}, {LABEL})"
    )
    unlabelled_df = updates_df.unionByName(adjacent_df.select(GOLD_COLUMNS)).drop(
        CHANGE_PCT, LABEL
    )
    changes_df = materialize(
        unlabelled_df.join(
            changed_labels_df.select(*KEY_COLUMNS, CHANGE_PCT, LABEL), KEY_COLUMNS
        ),
        "gold-changes",
    )
    lake.gold.upsert(changes_df, idempotency_key, removed=removed)
    adjacent_lookup.settle()
    return LoadReport.of(lake.gold, UPSERT, changes_df.count())


def refresh_gold(
    lake: Lake, today: date, lookback_days: int = LOOKBACK_DAYS
) -> LoadReport:
    """Overwrite the gold table with rows built from the raw files for the lookback window."""
    return load_gold(
        lake,
        build_gold_from_raw(lake, DateWindow.ending(today, lookback_days)),
        tag=_LABELLED,
    )


def append_gold(lake: Lake, today: date, append: int = 1) -> LoadReport:
    """Upsert the last ``append`` days of the raw files into the gold table and bring all labels up to date.

    An externally loaded table may have duplicate keys or stale labels in any partition, so it is fully
    rewritten. Subsequent appends produce the same result by rewriting only the changed partitions.
    """
    window = DateWindow.ending(today, append, "append")
    existing_df = require_gold(lake)
    new_df = build_gold_from_raw(lake, window)
    if lake.gold.state().tag == _LABELLED:
        return upsert_gold(lake, new_df)
    return load_gold(
        lake, merge_gold(existing_df, materialize(new_df, "new-gold")), tag=_LABELLED
    )
