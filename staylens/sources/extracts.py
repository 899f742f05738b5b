"""Read and write result extracts for downstream tools, as Parquet or CSV with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylens.sources import files

# Standard CSV: quotes are doubled and whitespace is preserved. Empty strings are written as "" and
# nulls as empty fields; a null sentinel that never occurs lets the reader distinguish them.
_WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": "\0",
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "parquet": {},
}
SUPPORTED_FORMATS = tuple(_WRITE_OPTIONS)


def validate_format(file_format: str) -> None:
    """Raise ValueError if `file_format` is not a supported extract format."""
    if file_format not in SUPPORTED_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(SUPPORTED_FORMATS)}"
        )


def read_extract(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read an extract with an explicit schema. A mismatched CSV header is an error."""
    validate_format(file_format)
    path = files.require_path(spark, f"{folder}/{name}", f"extract {name}")
    return spark.read.load(path, file_format, schema, **_READ_OPTIONS[file_format])


def write_extract(
    table: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the extract `name` to `folder`, overwriting any previous version, and read it back."""
    validate_format(file_format)
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain table name")
    table.write.save(
        f"{folder}/{name}", file_format, "overwrite", **_WRITE_OPTIONS[file_format]
    )
    return read_extract(table.sparkSession, folder, name, table.schema, file_format)
