"""SQL views over stored tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def replace_view(
    spark: SparkSession, name: str, schema: StructType, paths: Sequence[str], root: str
) -> None:
    """Create or replace the view ``dataset.table`` over Parquet paths under ``root``, creating the dataset if needed."""
    dataset, table = map(quoted, name.split("."))
    if paths:
        path_glob = (
            f"{root}/{{{','.join(path.removeprefix(f'{root}/') for path in paths)}}}"
        )
        columns = ", ".join(map(quoted, schema.names))
        query = f"SELECT {columns} FROM parquet.{quoted(path_glob)} WITH (mergeSchema = true)"
    else:
        null_exprs = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
            for column in schema
        )
        query = f"SELECT {', '.join(null_exprs)} WHERE false"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {dataset}")
    spark.sql(f"CREATE OR REPLACE VIEW {dataset}.{table} AS {query}")
