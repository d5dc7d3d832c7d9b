"""File formats for stored tables, with read and write options that round-trip values losslessly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.sources import files
from tickerloom.sources.views import quoted


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a file or directory. Without a schema, CSV columns are strings named by the header."""
        if not files.exists(spark, path):
            raise FileNotFoundError(f"No {self.name} data at {path}")
        return spark.read.load(path, self.name, schema, **self.read_options)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Append data files to a directory and write a ``_SUCCESS`` marker on completion."""
        options = {
            **self.write_options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        df.write.save(path, self.name, "append", list(partition_by) or None, **options)


@dataclass(frozen=True, repr=False)
class WriteResult:
    """The output path of a write and the metadata needed to read it back."""

    path: str
    spark: SparkSession
    file_format: FileFormat
    schema: StructType

    @cached_property
    def data(self) -> DataFrame:
        """The written rows, read back from storage."""
        return self.file_format.read(self.spark, self.path, self.schema).select(
            *map(quoted, self.schema.names)
        )

    @cached_property
    def rows(self) -> int:
        """The number of rows written, computed on first access.

        An ``Observation`` would avoid the extra scan, but in Spark 4.1 it leaves the session unable to send newly
        fitted MLlib models to the executors.
        """
        return self.data.count()

    def __repr__(self) -> str:
        return f"Written(path={self.path!r}, rows={self.rows})"


# RFC 4180 quoting. A fixed line separator keeps the parser from normalizing line breaks in quoted fields.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The null sentinel uses Unicode noncharacters, which do not occur in real text. Only unquoted empty fields
# are therefore read as null, and the quoted empty string ``""`` is preserved.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "nullValue": "\uffff\ufdd0\uffff",
}

# Prices, ratios and headlines have high cardinality, and attempting dictionary encoding doubles the write cost.
PARQUET = FileFormat(
    "parquet",
    {
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#ticker": "true",
        "parquet.enable.dictionary#date": "true",
    },
)
# For the widest tables, where better compression justifies a slower codec.
ZSTD_PARQUET = FileFormat("parquet", {**PARQUET.write_options, "compression": "zstd"})
JSON = FileFormat("json")

# Multiline CSV files are not splittable, so cap the number of records per file.
CSV = FileFormat(
    "csv", {**_CSV_DIALECT, "maxRecordsPerFile": "2000000"}, _CSV_READ_OPTIONS
)
WIDE_CSV = FileFormat(
    "csv", {**_CSV_DIALECT, "maxRecordsPerFile": "250000"}, _CSV_READ_OPTIONS
)


def build_external_csv_format(multiline: bool) -> FileFormat:
    """Build a format for external CSV with LF or CRLF line endings. Multiline files are not splittable."""
    options = {
        name: value for name, value in _CSV_READ_OPTIONS.items() if name != "lineSep"
    }
    return FileFormat(
        "csv", read_options={**options, "multiLine": str(multiline).lower()}
    )
