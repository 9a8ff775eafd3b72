"""Suppression list of erased accounts, which are excluded from all subsequent loads."""

from pyspark.sql import DataFrame, SparkSession

from gatehouse import files
from gatehouse.operators.skew import salted_join
from gatehouse.schemas import LONG, TIMESTAMP, build_schema
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sinks.keyed_table import KeyedTable

_ERASED_ACCOUNT_SCHEMA = build_schema(user_id=LONG, requested_at=TIMESTAMP)
# This on-disk size corresponds to a few million accounts.
_MAX_BROADCAST_BYTES = 2**25


class ErasedAccounts:
    """Stores each erased ``user_id`` and its earliest ``requested_at`` next to the other tables."""

    def __init__(self, spark: SparkSession, folder: str):
        batch_folder = BatchFolder(spark, f"{folder}/erased", _ERASED_ACCOUNT_SCHEMA)
        self.table = KeyedTable(
            batch_folder, ("user_id",), order=("~unix_micros(requested_at)",)
        )

    def add(self, requests_df: DataFrame) -> None:
        self.table.upsert(requests_df.where("user_id IS NOT NULL"))

    def fits_broadcast(self) -> bool:
        """Return whether the list can be broadcast, which lets ``without`` avoid a shuffle."""
        folder = self.table.folder
        n_bytes = sum(
            files.get_size_bytes(folder.spark, batch) for batch in folder.current()
        )
        return n_bytes <= _MAX_BROADCAST_BYTES

    def without(self, df: DataFrame) -> DataFrame:
        """Filter out rows with an erased ``user_id``. Skips the join if there are no erasures."""
        batches = self.table.folder.current()
        if not batches:
            return df
        erased_df = self.table.folder.read(batches).select("user_id")
        if self.fits_broadcast():
            return df.join(erased_df.hint("broadcast"), "user_id", "left_anti")
        return salted_join(df, erased_df, ["user_id"], df.columns, "left_anti")
