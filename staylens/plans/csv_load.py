"""Load CSV exports into typed tables and quarantine rejected lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources import csv_records
from staylens.sources.csv_records import STATUS_OK, POSITION_COLUMNS
from staylens.sources.tables import ACCEPTED, LOADED_TABLE_FOLDERS


@dataclass(frozen=True)
class LoadedExport:
    """An export stored in the Parquet partitions `outcome=accepted` and `outcome=quarantined`."""

    stored: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid, typed records without parsing metadata."""
        accepted_df = self.stored.filter(F.col("outcome") == ACCEPTED)
        return accepted_df.drop(*POSITION_COLUMNS, "status", "line_text", "outcome")

    @property
    def quarantined(self) -> DataFrame:
        """The rejected lines with their position, status and text."""
        quarantined_df = self.stored.filter(F.col("outcome") == "quarantined")
        return quarantined_df.select(*POSITION_COLUMNS, "status", "line_text")

    @property
    def verdicts(self) -> DataFrame:
        """The validation status of every data line, with parsed values for accepted lines."""
        return self.stored.drop("line_text", "outcome")


def _write_parsed_export(parsed: DataFrame, path: str) -> LoadedExport:
    """Write accepted and quarantined rows in a single pass, overwriting any previous load."""
    outcome = F.when(F.col("status") == STATUS_OK, ACCEPTED).otherwise("quarantined")
    output_df = parsed.withColumn("outcome", outcome)
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("outcome").parquet(path)
    return LoadedExport(parsed.sparkSession.read.schema(output_df.schema).parquet(path))


def load_users(lines: DataFrame, output_dir: str) -> LoadedExport:
    """Load user exports into `loaded_users` in `output_dir`, with one accepted row per user."""
    return _write_parsed_export(
        csv_records.parse_users(lines),
        f"{output_dir}/{LOADED_TABLE_FOLDERS['app_users']}",
    )


def load_events(lines: DataFrame, output_dir: str) -> LoadedExport:
    """Load event exports into `loaded_events` in `output_dir`."""
    return _write_parsed_export(
        csv_records.parse_events(lines),
        f"{output_dir}/{LOADED_TABLE_FOLDERS['app_events']}",
    )
