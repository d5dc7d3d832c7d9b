"""Stored tables, file formats and scratch space."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tests.odd_rows import SPECIAL_CHARS_TEXT
from tests.support import assert_same_rows, march_date, to_sorted_tuples
from tickerloom.settings import DateWindow
from tickerloom.sources.exports import write_export
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tickerloom.sources.store import IdempotencyKey
from tickerloom.sources.tables import create_local_dataframe


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, "id int, value string")


def test_reading_missing_table_raises(lake):
    assert not lake.table("nothing").exists()
    with pytest.raises(FileNotFoundError, match="nothing"):
        lake.table("nothing").read()


@pytest.mark.parametrize("name", ["", "../outside", "a/b", "a..b"])
def test_rejects_unsafe_table_names(lake, name):
    with pytest.raises(ValueError, match="table name"):
        lake.table(name)


def test_table_can_be_replaced_with_rows_read_from_itself(spark, lake):
    table = lake.table("pairs")
    first_write = table.replace(pairs(spark, (1, "a")))
    snapshot = table.read()
    assert table.replace(snapshot.union(snapshot)).rows == 2
    assert to_sorted_tuples(table.read()) == [(1, "a"), (1, "a")]
    assert to_sorted_tuples(snapshot) == [(1, "a")]
    assert table.superseded() == [first_write.path]


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("pairs")
    table.replace(pairs(spark, (1, "a")))
    failing_df = spark.range(0, 4, 1, 4).select(
        "id", expr("if(id = 3, raise_error('stopped'), 'b') AS value")
    )
    with pytest.raises(Exception, match="stopped"):
        table.append(failing_df, IdempotencyKey("second"))
    assert not table.has(IdempotencyKey("second"))
    table.append(pairs(spark, (2, "c")), IdempotencyKey("second"))
    assert table.has(IdempotencyKey("second"))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "c")]


def test_upserts_merge_into_initial_data(spark, lake):
    table = lake.table(
        "pairs", key=["id"], initial=pairs(spark, (1, "a"), (2, "b"), (3, "c"))
    )
    table.upsert(pairs(spark, (2, "x"), (4, "d")))
    table.upsert(pairs(spark, (2, None)), removed=pairs(spark, (3, None), (4, None)))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, None)]
    table.upsert(pairs(spark, (3, "back")))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, None), (3, "back")]


def test_row_ids_increase_across_appends(spark, lake):
    table = lake.table("pairs")
    for value in "abc":
        table.append(pairs(spark, (1, value)))
    assert table.read().columns == ["id", "value"]
    assert [
        value
        for _, value in to_sorted_tuples(table.read(numbered=True), "row_id", "value")
    ] == ["a", "b", "c"]


def make_close_prices(spark, *rows):
    return create_local_dataframe(
        spark,
        [("A", day, close) for day, close in rows],
        "ticker string, date date, close double",
    )


def test_repeated_upserts_rewrite_only_affected_partitions(spark, lake):
    table = lake.panel("bars")
    january = DateWindow(date(2026, 1, 1), date(2026, 1, 31))
    table.replace(
        make_close_prices(spark, (date(2026, 1, 15), 1.0), (march_date(1), 1.0))
    )
    january_files = table.read(january).inputFiles()
    for i in range(40):
        table.upsert(make_close_prices(spark, (march_date(1), float(i))))
    assert table.read(january).inputFiles() == january_files
    assert len(table.read().inputFiles()) == 2
    assert to_sorted_tuples(table.read(), "close") == [(1.0,), (39.0,)]


def test_date_window_prunes_partitions(spark, lake, plan):
    table = lake.panel("bars")
    days = [None, date(1969, 12, 20), date(1969, 12, 30), march_date(1), march_date(20)]
    table.replace(make_close_prices(spark, *((day, 1.0) for day in days)))
    for day in days[1:]:
        df = table.read(DateWindow(day, day))
        assert (to_sorted_tuples(df, "date"), len(df.inputFiles())) == ([(day,)], 1)
    assert "PartitionFilters: [isnotnull(_part" in plan(df, "formatted")
    assert table.read().count() == len(days)


def test_deleting_superseded_folders_preserves_data_and_idempotency_keys(spark, lake):
    table = lake.panel("bars")
    table.upsert(
        make_close_prices(spark, (march_date(1), 1.0), (march_date(20), 1.0)),
        IdempotencyKey("first"),
    )
    for batch_id in range(2):
        table.upsert(
            make_close_prices(spark, (march_date(20), 2.0 + batch_id)),
            IdempotencyKey("later", batch_id),
        )
    assert len(table.superseded()) == 2
    for folder in table.superseded():
        assert Path(folder).is_relative_to(lake.root)
        shutil.rmtree(folder)
    assert (
        table.has(IdempotencyKey("first"))
        and table.has(IdempotencyKey("later", 1))
        and not table.has(IdempotencyKey("later", 2))
    )
    table.upsert(make_close_prices(spark, (march_date(21), 4.0)))
    assert to_sorted_tuples(table.read(), "close") == [(1.0,), (3.0,), (4.0,)]


def test_catalog_table_returns_current_rows(spark, tmp_path):
    table = Lake(spark, str(tmp_path), dataset="named").panel("bars")
    table.replace(make_close_prices(spark))
    assert (
        spark.table("named.bars").dtypes == make_close_prices(spark).dtypes
        and spark.table("named.bars").isEmpty()
    )
    table.append(make_close_prices(spark, (march_date(1), 1.0), (march_date(20), 1.0)))
    table.upsert(make_close_prices(spark, (march_date(20), 2.0)))
    table.append(
        make_close_prices(spark, (march_date(2), 3.0)).selectExpr("*", "'new' AS note")
    )
    assert to_sorted_tuples(spark.table("named.bars"), "close", "note") == [
        (1.0, None),
        (2.0, None),
        (3.0, "new"),
    ]
    assert spark.table("named.bars").columns == ["ticker", "date", "close", "note"]


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    path = str(tmp_path / "export")
    write_export(pairs(spark, (1, "old")), path)
    assert write_export(pairs(spark, (2, "new")), f"{path}/").path == path
    with pytest.raises(Exception, match="stopped"):
        write_export(spark.range(1).selectExpr("string(raise_error('stopped'))"), path)
    assert to_sorted_tuples(spark.read.csv(path, header=True)) == [("2", "new")]

    unrelated_file = tmp_path / "foreign" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    for existing_path in (unrelated_file.parent, unrelated_file):
        with pytest.raises(FileExistsError, match="left alone"):
            write_export(pairs(spark), str(existing_path))
    assert unrelated_file.read_text() == "keep me"


def test_csv_round_trip_preserves_values(spark, lake):
    texts = [
        None,
        "",
        " a ",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "\x00",
        "#x",
        "null",
        SPECIAL_CHARS_TEXT * 5000,
    ]
    numbers = [None, 0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308] * 3
    df = create_local_dataframe(
        spark,
        [
            (text, value, date(1, 1, 1), text)
            for text, value in zip(texts, numbers, strict=True)
        ],
        "first string, value double, day date, last string",
    )
    assert to_sorted_tuples(
        write_export(df, lake.export_path("awkward")).data
    ) == to_sorted_tuples(df)


def test_empty_table_preserves_schema(spark, lake):
    for table in (lake.table("empty"), lake.market):
        assert table.replace(pairs(spark)).rows == 0
        assert table.read().dtypes == [("id", "int"), ("value", "string")]
        assert table.read().isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark):
    df = pairs(spark, (1, "a"))
    materialized = materialize(df, "pairs")
    assert_same_rows(materialized, df)
    assert materialized.inputFiles()[0].startswith(
        Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_dir = Path(create_scratch_folder(spark, "before"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "inside"))
        assert scoped_dir.exists()
    assert (
        outer_dir.exists()
        and not scoped_dir.exists()
        and Path(create_scratch_folder(spark, "after")).exists()
    )


def test_local_session_defaults_to_temp_checkpoint_dir(spark, tmp_path, monkeypatch):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
    )
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    first, second = (Path(create_scratch_folder(session, "pairs")) for _ in range(2))
    assert first != second
    assert first.parent == second.parent
    assert first.is_dir() and first.is_relative_to(tmp_path)


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "pairs")
