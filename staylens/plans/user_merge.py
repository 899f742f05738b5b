"""Merge the user change feed into the users table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import month_start
from staylens.operators.accounts import VERSION_COLUMNS, get_latest_updates
from staylens.sources import schemas
from staylens.sources.batch_table import UpsertTable


class UserTable:
    """A persisted users table in which each row carries the version of its latest change.

    Deleted accounts are kept as tombstones with no user data. An older change that arrives late
    therefore cannot overwrite a newer one or restore the account, and batch replay is idempotent.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = {**schemas.USERS, **schemas.USER_UPDATES}
        self._table = UpsertTable(
            spark, f"{base_dir}/users", schema, ["user_id"], newest_by=VERSION_COLUMNS
        )

    def start_from(self, users: DataFrame) -> None:
        """Write the initial users snapshot, unless the table already exists."""
        null_versions = {
            name: F.lit(None).cast(schemas.USER_UPDATES[name])
            for name in VERSION_COLUMNS
        }
        snapshot = schemas.enforce_schema(users, schemas.USERS, "users")
        self._table.write(
            0, snapshot.withColumns({**null_versions, "is_deleted": F.lit(False)})
        )

    def merge(self, updates: DataFrame) -> None:
        """Apply one batch of inserts, updates and deletes, writing only the affected users."""
        batch = self._table.next_batch
        if batch == 0:
            raise FileNotFoundError(
                f"No users table at {self._table.path}; start it first"
            )
        updates = schemas.enforce_schema(updates, schemas.USER_UPDATES, "user updates")
        changes = get_latest_updates(updates.select(*schemas.USER_UPDATES))
        changes = changes.withColumn("signup_month", month_start("signup_date"))
        non_key_cols = [name for name in schemas.USERS if name != "user_id"]
        null_if_deleted = {
            name: F.when(~F.col("is_deleted"), F.col(name)) for name in non_key_cols
        }
        self._table.write(batch, changes.withColumns(null_if_deleted))

    def read(self) -> DataFrame:
        """Return the current row for each non-deleted account."""
        return self._table.read().filter(~F.col("is_deleted")).select(*schemas.USERS)
