"""Model persistence. A model version becomes visible only after all of its artifacts are written."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tickerloom.ml.encoding import INPUT_NAMES_SCHEMA, FeatureEncoding
from tickerloom.ml.forest import Forest
from tickerloom.ml.forest_fit import ForestSettings
from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.sources import files
from tickerloom.sources.formats import PARQUET
from tickerloom.sources.versions import VersionStore

_METADATA_FILE = "model.json"


@contextmanager
def new_model(
    spark: SparkSession, path: str, features: Sequence[str], settings: Mapping
) -> Iterator[str]:
    """Yield the folder for a model's next version, and commit it by writing ``model.json`` if the block succeeds."""
    store = VersionStore(spark, path, _METADATA_FILE)
    version = store.next_number()
    yield store.folder(version)
    store.finish(version, {"features": list(features), "settings": dict(settings)})


def save_forest(
    path: str, nodes: DataFrame, encoding: FeatureEncoding, settings: ForestSettings
) -> None:
    """Save a forest's nodes with its ordered input names and its settings."""
    with new_model(
        nodes.sparkSession, path, encoding.features, asdict(settings)
    ) as folder:
        PARQUET.write(nodes, f"{folder}/nodes")
        PARQUET.write(encoding.input_names(), f"{folder}/input_names")


def find_latest_model(spark: SparkSession, path: str) -> tuple[str, dict]:
    """Return the folder and metadata of the latest committed version of a saved model."""
    store = VersionStore(spark, path, _METADATA_FILE)
    latest = store.latest()
    if latest is None:
        raise FileNotFoundError(f"No model is saved at {path}")
    version, metadata = latest
    return store.folder(version), metadata


def load_input_names(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``position`` and ``name`` of every input of a saved forest."""
    return PARQUET.read(
        spark, f"{find_latest_model(spark, path)[0]}/input_names", INPUT_NAMES_SCHEMA
    )


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load a forest saved by :func:`save_forest`, or a standalone node table if the path ends in ``.parquet``."""
    if path.endswith(".parquet"):
        return Forest.of(PARQUET.read(spark, path, INPUT_SCHEMAS["forest_nodes"]))
    folder, metadata = find_latest_model(spark, path)
    if not metadata.get("features") or not files.exists(spark, f"{folder}/input_names"):
        raise ValueError(f"The model at {path} has no input names")
    nodes = PARQUET.read(spark, f"{folder}/nodes", INPUT_SCHEMAS["forest_nodes"])
    return Forest.of(nodes, metadata["features"], metadata["settings"]["max_depth"])
