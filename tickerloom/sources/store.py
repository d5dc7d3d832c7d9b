"""Versioned tables backed by partitioned files, updated atomically with partition-level copy-on-write."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from tickerloom.settings import DateWindow
from tickerloom.sources import files
from tickerloom.sources.formats import PARQUET, FileFormat, WriteResult
from tickerloom.sources.versions import VERSION_COLUMN, VersionStore
from tickerloom.sources.views import replace_view

PARTITION_COLUMN = "_part"
DATE_PARTITION_EXPR = "unix_date(date)"

# A derived ``row_id`` combines the version number with the row's index in its file. The large offset makes
# it also sort after the IDs of seed data.
_DERIVED_ROW_ID = f"{1 << 62} + shiftleft({VERSION_COLUMN}, 35) + _metadata.row_index"


class Partitioning(NamedTuple):
    """Range partitioning on an integer SQL expression, ``width`` values per partition. Nulls go to partition 0."""

    value: str
    width: int

    def column(self) -> Column:
        """Return the expression for a row's partition ID."""
        return expr(f"coalesce(({self.value}) DIV {self.width}, 0)")


class IdempotencyKey(NamedTuple):
    """Identifies a step, such as a micro-batch, that must be applied only once. Numbers increase within a job."""

    job: str
    number: int = 0
    run: str = ""


@dataclass(frozen=True)
class TableState:
    """Table metadata: the active versions of each partition, the last load's ``tag`` and each job's last step."""

    version: int = 0
    columns: dict[str, dict] = field(default_factory=dict)
    partitioning: Sequence | None = None
    parts: dict[str, list[int]] = field(default_factory=dict)
    tag: str | None = None
    steps: dict[str, Sequence] = field(default_factory=dict)


class StoredTable:
    """A table with atomic writes, so readers always see a consistent snapshot.

    ``key`` identifies a row for upserts. ``partitioning`` takes effect on the next :meth:`replace`. ``initial`` is
    external seed data that is read in place of the table until its first write. ``view`` names a SQL view
    that is refreshed after every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        *,
        key: Sequence[str] = (),
        partitioning: Partitioning | None = None,
        initial: DataFrame | None = None,
        view: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.key = list(key)
        self.partitioning = partitioning
        self.initial = initial
        self.view = view
        self.versions = VersionStore(spark, path, "_state.json")

    def state(self) -> TableState:
        """Return the latest committed state. Its ``version`` is 0 before the first commit."""
        latest = self.versions.latest()
        return (
            TableState(**latest[1])
            if latest
            else TableState(partitioning=self.partitioning)
        )

    def exists(self) -> bool:
        """Return whether the table has seed data or a committed version, even an empty one."""
        return self.initial is not None or self.state().version > 0

    def has(self, step: IdempotencyKey) -> bool:
        """Return whether ``step`` is already committed, in which case a restarted job must skip it."""
        last_number, run_id = self.state().steps.get(step.job, (-1, step.run))
        if run_id != step.run:
            raise ValueError(
                f"{self.path} was fed by another run of {step.job}; go on from that run's checkpoint"
            )
        return step.number <= last_number

    def read(
        self, window: DateWindow | None = None, *, numbered: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to a ``date`` window. Later writes do not affect it.

        With ``numbered``, rows include a ``row_id`` that increases with load order.
        """
        state = self.state()
        if not state.version:
            if self.initial is None:
                raise FileNotFoundError(f"Nothing is stored at {self.path}")
            return (
                self.initial if window is None else self.initial.filter(window.holds())
            )
        df = (
            self._scan(state, state.parts)
            if window is None
            else self._scan_window(state, window)
        )
        if numbered:
            existing_id = col("row_id") if "row_id" in state.columns else lit(None)
            df = df.withColumn("row_id", coalesce(existing_id, expr(_DERIVED_ROW_ID)))
        return df.drop(VERSION_COLUMN, PARTITION_COLUMN)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of ``df`` map to."""
        state = self.state()
        return self._scan(state, _get_partition_dirs(df, state)).drop(
            VERSION_COLUMN, PARTITION_COLUMN
        )

    def replace(
        self, df: DataFrame, tag: str | None = None, *, in_ranges: bool = False
    ) -> WriteResult:
        """Overwrite the table with ``df``. ``tag`` annotates the data until the next replace or append.

        Set ``in_ranges`` to skip the shuffle when ``df`` is already range-partitioned by the partitioning value.
        """
        state = TableState(partitioning=self.partitioning, steps=self.state().steps)
        return self._write(df, state, tag=tag, in_ranges=in_ranges)

    def append(self, df: DataFrame, step: IdempotencyKey | None = None) -> WriteResult:
        """Append ``df`` to the table without checking for duplicate keys."""
        return self._write(df, self._own_state(), step=step)

    def upsert(
        self,
        df: DataFrame,
        step: IdempotencyKey | None = None,
        *,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete stored rows whose keys are in ``removed``."""
        keys_df = (
            df.select(self.key)
            if removed is None
            else df.select(self.key).union(removed.select(self.key))
        )
        self.merge(
            df,
            lambda stored_df: stored_df.join(
                keys_df, self.key, "left_anti"
            ).unionByName(df),
            step,
            keys_df,
        )

    def merge(
        self,
        df: DataFrame,
        merge_func: Callable[[DataFrame], DataFrame],
        step: IdempotencyKey | None = None,
        changed_df: DataFrame | None = None,
    ) -> None:
        """Rewrite the partitions of ``changed_df`` (default ``df``) by applying ``merge_func`` to their stored rows.

        Other partitions are unchanged. If the table does not exist yet, it is created from ``df``.
        """
        state = self._own_state()
        partitions = (
            _get_partition_dirs(df if changed_df is None else changed_df, state)
            if state.version
            else []
        )
        if state.version:
            df = merge_func(
                self._scan(state, partitions).drop(VERSION_COLUMN, PARTITION_COLUMN)
            ).select(*state.columns)
        self._write(df, state, dropped=partitions, tag=state.tag, step=step)

    def show_in_sql(self) -> None:
        """Point ``view`` at the current snapshot. New sessions without a persistent catalog must call this."""
        state = self.state()
        replace_view(
            self.spark,
            self.view,
            _get_schema(state),
            self._folders(state, state.parts),
            self.path,
        )

    def superseded(self) -> list[str]:
        """List the directories no longer needed for reads or restarts, for a retention policy to delete."""
        state = self.state()
        active_paths = set(self._folders(state, state.parts))
        active_versions = set().union(*state.parts.values())
        paths = []
        for version in self.versions.started():
            if version in active_versions:
                paths += [
                    self.versions.folder(version) + partition
                    for partition in self._written_parts(state, version)
                ]
            elif version < state.version:
                paths.append(self.versions.folder(version))
        return [path for path in paths if path not in active_paths]

    def _own_state(self) -> TableState:
        """Return the current state, first copying in the seed data if needed. Its source is never modified."""
        if self.initial is not None and not self.state().version:
            self.replace(self.initial)
        return self.state()

    def _folders(self, state: TableState, partitions: Collection[str]) -> list[str]:
        return [
            self.versions.folder(version) + partition
            for partition in partitions
            for version in state.parts.get(partition, [])
        ]

    def _written_parts(self, state: TableState, version: int) -> list[str]:
        if not state.partitioning:
            return [""]
        names = files.list_child_names(self.spark, self.versions.folder(version))
        return [f"/{name}" for name in names if name.startswith(f"{PARTITION_COLUMN}=")]

    def _scan(self, state: TableState, partitions: Collection[str]) -> DataFrame:
        schema = _get_schema(state).add(VERSION_COLUMN, "long")
        reader = self.spark.read.schema(
            schema.add(PARTITION_COLUMN, "long") if state.partitioning else schema
        )
        paths = self._folders(state, partitions)
        path_options = {"basePath": self.path} if paths else {}
        return reader.load(
            paths,
            self.file_format.name,
            **self.file_format.read_options,
            **path_options,
        )

    def _scan_window(self, state: TableState, window: DateWindow) -> DataFrame:
        partition_expr, width = state.partitioning or (None, 1)
        if partition_expr != DATE_PARTITION_EXPR:
            return self._scan(state, state.parts).filter(window.holds())
        min_id, max_id = (int(day / width) for day in window.epoch_days())
        partitions = [
            partition
            for partition in state.parts
            if min_id <= int(partition.partition("=")[2]) <= max_id
        ]
        return self._scan(state, partitions).filter(
            col(PARTITION_COLUMN).between(min_id, max_id) & window.holds()
        )

    def _write(
        self,
        df: DataFrame,
        state: TableState,
        *,
        dropped: Collection[str] = (),
        tag: str | None = None,
        step: IdempotencyKey | None = None,
        in_ranges: bool = False,
    ) -> WriteResult:
        version = self.versions.next_number()
        schema = df.schema
        path = self.versions.folder(version)
        if state.partitioning:
            # Rebalancing coalesces a small partition into one file while splitting a large one across tasks.
            # Sorting within files lets selective filters skip row groups.
            partitioning = Partitioning(*state.partitioning)
            partitioned_df = df.withColumn(PARTITION_COLUMN, partitioning.column())
            balanced_df = (
                partitioned_df
                if in_ranges
                else partitioned_df.hint("rebalance", PARTITION_COLUMN)
            )
            self.file_format.write(
                balanced_df.sortWithinPartitions(
                    PARTITION_COLUMN, expr(partitioning.value)
                ),
                path,
                [PARTITION_COLUMN],
            )
        else:
            self.file_format.write(df, path)
        partitions = {
            partition: versions
            for partition, versions in state.parts.items()
            if partition not in dropped
        }
        partitions |= {
            partition: [*partitions.get(partition, []), version]
            for partition in self._written_parts(state, version)
        }
        columns = state.columns | {column.name: column.jsonValue() for column in schema}
        steps = state.steps | ({step.job: step[1:]} if step else {})
        self.versions.finish(
            version,
            asdict(
                TableState(version, columns, state.partitioning, partitions, tag, steps)
            ),
        )
        if self.view:
            self.show_in_sql()
        return WriteResult(path, self.spark, self.file_format, schema)


def _get_schema(state: TableState) -> StructType:
    return StructType.fromJson({"fields": list(state.columns.values())})


def _get_partition_dirs(df: DataFrame, state: TableState) -> list[str]:
    if not state.partitioning:
        return [""]
    partition_ids_df = df.select(Partitioning(*state.partitioning).column()).distinct()
    return [
        f"/{PARTITION_COLUMN}={partition_id}"
        for (partition_id,) in partition_ids_df.collect()
    ]
