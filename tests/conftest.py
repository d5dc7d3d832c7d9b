"""Shared fixtures for the Spark session and test datasets."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import arrow_table
from tickerloom.queries.inputs import Inputs
from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.session import build_session, temporarily
from tickerloom.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Use a half-hour UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return f"{samples_root}/sf0.001"


@pytest.fixture(scope="session")
def larger_dir(samples_root):
    return f"{samples_root}/sf0.01"


@pytest.fixture(scope="session")
def data_dir(spark, sample_dir, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus the edge-case rows."""
    input_dir = tmp_path_factory.mktemp("inputs")
    for name in INPUT_SCHEMAS:
        edge_cases = arrow_table(name, EDGE_CASE_ROWS.get(name, []))
        sample = pq.read_table(f"{sample_dir}/{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


@pytest.fixture(scope="session")
def inputs(spark, data_dir):
    return Inputs(spark, data_dir)


@pytest.fixture(scope="session")
def lexicon(inputs):
    return inputs.lexicon()


@pytest.fixture(scope="session")
def features(inputs, lexicon):
    return inputs.features(lexicon)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def shuffle_joins(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporarily(spark, overrides):
        yield
