"""Target tables for every load: the keyed login table and the quarantine tables.

Regardless of write order, messages take precedence over backfilled log rows, which take
precedence over rows imported with ``adopt``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from gatehouse import files
from gatehouse.operators.cleaning import accepted, filter_rejected
from gatehouse.operators.latest import latest_per_key
from gatehouse.schemas import (
    BINARY,
    CLEAN_COLUMNS,
    CLEAN_LOGIN_SCHEMA,
    BOOLEAN,
    INT,
    LOG_RECORD_SCHEMA,
    LOGIN_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sinks.cassandra import CassandraLoginTable
from gatehouse.sinks.erased import ErasedAccounts
from gatehouse.sinks.keyed_table import KeyedTable

REJECTED_MESSAGE_SCHEMA = build_schema(
    msg_offset=LONG,
    partition_no=INT,
    sent_at=TIMESTAMP,
    reject_reason=STRING,
    msg_value=BINARY,
)
STORED_LOGIN_SCHEMA = build_schema(
    CLEAN_LOGIN_SCHEMA,
    msg_offset=LONG,
    row_index=LONG,
    is_repaired=BOOLEAN,
    is_restored=BOOLEAN,
)
_CANDIDATE_SCHEMA = build_schema(
    STORED_LOGIN_SCHEMA, partition_no=INT, sent_at=TIMESTAMP
)
_ARRIVAL_ORDER = ("msg_offset", "row_index")
_UPSERT_ORDER = (*_ARRIVAL_ORDER, "is_restored")


def login_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each user's last-arrived login per hour of day, with source metadata."""
    return KeyedTable(
        BatchFolder(spark, path, STORED_LOGIN_SCHEMA), LOGIN_KEY, _UPSERT_ORDER
    )


class PartitionedLoginTable(KeyedTable):
    """Login table for topics where messages with the same key may span multiple partitions.

    The highest offset in each partition is a candidate, and the latest ``sent_at`` wins. All
    candidates are retained, because a partition's next message may have an earlier timestamp and
    make another partition's candidate the latest again.
    """

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> PartitionedLoginTable:
        return cls(
            BatchFolder(spark, path, _CANDIDATE_SCHEMA),
            (*LOGIN_KEY, "partition_no"),
            _UPSERT_ORDER,
        )

    def read(self) -> DataFrame:
        return latest_per_key(super().read(), LOGIN_KEY, ["sent_at", "partition_no"])


def message_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quarantine table of rejected messages, with their reject reason and payload.

    The key deduplicates messages when a topic is replayed, while preserving messages from
    different topics that share an offset.
    """
    key_cols = ("msg_offset", "partition_no", "sent_at", "msg_value")
    return KeyedTable(
        BatchFolder(spark, path, REJECTED_MESSAGE_SCHEMA), key_cols, ("reject_reason",)
    )


def log_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quarantine table of rejected log rows and reasons, deduplicated across reloads."""
    folder = BatchFolder(
        spark, path, build_schema(LOG_RECORD_SCHEMA, reject_reason=STRING)
    )
    return KeyedTable(folder, ("row_index",), ("reject_reason",))


@dataclass(frozen=True)
class LoginTargets:
    table: KeyedTable | CassandraLoginTable
    quarantine: KeyedTable
    log_quarantine: KeyedTable
    erased: ErasedAccounts

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        folder: str,
        table: KeyedTable | CassandraLoginTable | None = None,
    ) -> LoginTargets:
        """Build the targets under ``folder``. ``table`` defaults to Parquet in ``logins``."""
        return cls(
            table or login_table(spark, f"{folder}/logins"),
            message_quarantine(spark, f"{folder}/quarantine"),
            log_quarantine(spark, f"{folder}/log_quarantine"),
            ErasedAccounts(spark, folder),
        )

    def create(self) -> None:
        """Create missing targets. Fail if the quarantine has batches but the table has none."""
        self.table.create()
        self.quarantine.create()
        is_new_folder = (
            isinstance(self.table, KeyedTable) and not self.table.folder.current()
        )
        if is_new_folder and self.quarantine.folder.current():
            raise ValueError(
                f"messages went to another table than {self.table.folder.path}"
            )

    def storable(self, logins_df: DataFrame) -> DataFrame:
        """Filter out erased accounts and add any missing source metadata columns as nulls."""
        missing_fields = (
            field for field in _CANDIDATE_SCHEMA if field.name not in logins_df.columns
        )
        null_cols = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        return self.erased.without(logins_df).withColumns(null_cols)

    def adopt(self, logins_df: DataFrame) -> None:
        """Start a Parquet table from another table's rows. Adopting the same again changes nothing.

        Other rows are refused, since nothing would say which of two adopted rows is the newer.
        """
        if not isinstance(self.table, KeyedTable):
            raise TypeError("only a Parquet login table can adopt rows")
        self.create()
        logins_df = logins_df.select(*CLEAN_COLUMNS)
        row_hash = xxhash64(struct("*").cast("string"))
        label = f"adopted{logins_df.agg(bit_xor(row_hash)).first()[0] or 0:+x}"
        if not files.claim_folder(
            logins_df.sparkSession, f"{self.table.folder.path}/_adopted", label
        ):
            raise ValueError(f"{self.table.folder.path} has already adopted other rows")
        self.table.upsert_unique(self.storable(logins_df), label)

    def store(self, routed_df: DataFrame, label: str | None = None) -> None:
        """Upsert accepted messages and quarantine rejected ones. Cache ``routed_df`` first."""
        routed_df = self.storable(routed_df)
        self.table.upsert(accepted(routed_df), label)
        self.quarantine.upsert(filter_rejected(routed_df), label)

    def origins(self) -> DataFrame:
        """Return the Parquet table's rows with their ``origin`` and ``source_position``."""
        origin = (
            when(col("is_repaired"), "repair")
            .when(isnotnull("msg_offset"), "topic")
            .when(isnotnull("row_index"), "log")
            .otherwise("stored")
        )
        position = coalesce(*_ARRIVAL_ORDER).alias("source_position")
        return self.table.read().select(
            *CLEAN_COLUMNS, origin.alias("origin"), position
        )

    def destinations(self) -> DataFrame:
        """Return each message in the Parquet targets, with its key or reject reason.

        The result after a restart must match that of an uninterrupted run.
        """
        stored_df = self.table.read().select(
            "msg_offset", lit("table").alias("destination"), *LOGIN_KEY
        )
        quarantined_df = self.quarantine.read().select(
            "msg_offset", lit("quarantine").alias("destination"), "reject_reason"
        )
        return stored_df.unionByName(quarantined_df, allowMissingColumns=True)
