"""Account erasure across all stores that hold login data."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatehouse.functions.aggregates import sum_where
from gatehouse.functions.fields import user_id_to_long
from gatehouse.operators.messages import decode
from gatehouse.plans.archive import history_quarantine, login_history, write_history
from gatehouse.scratch import materialize, create_scratch_folder
from gatehouse.sinks.batch_folder import DailyTable
from gatehouse.sinks.erased import ErasedAccounts
from gatehouse.sinks.keyed_table import KeyedTable
from gatehouse.sinks.login_targets import LoginTargets
from gatehouse.sources.tables import read_log, read_table, stream_messages
from gatehouse.streaming.ingest import start_ingest

_STAGE_COUNT_COLUMNS = ("n_before", "n_after_erasure", "n_after_replay")


class IncompleteErasureError(RuntimeError):
    """Raised when files still contain rows of erased accounts."""


def _with_user_id(df: DataFrame) -> DataFrame:
    """Add ``user_id`` if missing. Quarantined messages have it only in their payload."""
    if "user_id" in df.columns:
        return df
    return decode(df, ["user_id"]).withColumn(
        "user_id", user_id_to_long(col("user_id"))
    )


def _read_retained_rows(store: KeyedTable | DailyTable) -> DataFrame:
    """Read all rows a store must retain, including any candidate rows that ``read()`` omits."""
    df = (
        store.winners(store.folder.read())
        if isinstance(store, KeyedTable)
        else store.read()
    )
    return _with_user_id(df)


@dataclass(frozen=True)
class AccountStores:
    """The Parquet load targets and the login history in ``history_folder``."""

    spark: SparkSession
    targets: LoginTargets
    history_folder: str

    def erase(self, requests: DataFrame) -> None:
        """Erase the accounts in ``requests`` (``user_id``, ``requested_at``). Loads must be stopped.

        The requests are recorded first, so no load can restore the accounts and a failed run can be
        retried. Each store is then rewritten without them, and this application's superseded batches
        are deleted. Batches from earlier applications are left in place for ``verify`` to report.
        """
        self.targets.create()
        self.targets.erased.add(requests)
        ErasedAccounts(self.spark, self.history_folder).add(requests)
        can_broadcast = self.targets.erased.fits_broadcast()
        for _, store in self._stores():
            store.folder.replace(
                self.targets.erased.without(_read_retained_rows(store)),
                gathered=can_broadcast,
            )
            store.folder.expire()

    def verify(self) -> None:
        """Raise if any store has rows of an erased account in a current or superseded batch."""
        erased = self.targets.erased.table.read()
        affected_batches = []
        for _, store in self._stores():
            for batches in filter(
                None, (store.folder.current(), store.folder.superseded())
            ):
                users = (
                    _with_user_id(store.folder.read(batches))
                    .select("user_id")
                    .distinct()
                )
                if not users.join(erased, "user_id").isEmpty():
                    affected_batches += batches
        if affected_batches:
            raise IncompleteErasureError(
                "erased accounts remain in:\n" + "\n".join(affected_batches)
            )

    def counts(self) -> DataFrame:
        """Return the row ``count`` per ``store`` and ``user_id``."""
        users = (
            _read_retained_rows(store).select(lit(name).alias("store"), "user_id")
            for name, store in self._stores()
        )
        return reduce(DataFrame.union, users).groupBy("store", "user_id").count()

    def _stores(self) -> Iterator[tuple[str, KeyedTable | DailyTable]]:
        if not isinstance(self.targets.table, KeyedTable):
            raise TypeError("accounts can be erased only from a Parquet login table")
        yield "table", self.targets.table
        yield "quarantine", self.targets.quarantine
        if self.targets.log_quarantine.folder.current():
            yield "log_quarantine", self.targets.log_quarantine
        yield "history", login_history(self.spark, self.history_folder)
        yield "history_quarantine", history_quarantine(self.spark, self.history_folder)


def erase_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stores, erase the requested accounts, then replay the load.

    Rows are counted per store and account after each stage. The counts show that the accounts
    were erased, that a replay does not restore them, and that no other account lost rows.
    """
    folder = output_dir or create_scratch_folder(spark)
    targets = LoginTargets.under(spark, f"{folder}/live")
    stores = AccountStores(spark, targets, f"{folder}/archive")

    def load_stores(checkpoint_dir: str) -> None:
        start_ingest(
            stream_messages(spark, data_dir), targets, checkpoint_dir
        ).awaitTermination()
        write_history(read_log(spark, data_dir), stores.history_folder)

    def snapshot_counts(stage: str) -> DataFrame:
        return materialize(stores.counts()).withColumn("moment", lit(stage))

    targets.adopt(read_table(spark, data_dir, "stored_logins"))
    load_stores(f"{folder}/progress")
    counts = snapshot_counts("n_before")
    stores.erase(read_table(spark, data_dir, "erasure_requests"))
    counts = counts.union(snapshot_counts("n_after_erasure"))
    load_stores(create_scratch_folder(spark))
    stores.verify()
    counts = counts.union(snapshot_counts("n_after_replay"))

    totals = (
        sum_where(col("moment") == name, "count").alias(name)
        for name in _STAGE_COUNT_COLUMNS
    )
    erased = targets.erased.table.read().withColumn("is_erased", lit(True))
    report = (
        counts.groupBy("store", "user_id").agg(*totals).join(erased, "user_id", "left")
    )
    return report.select(
        "store", "user_id", "is_erased", "requested_at", *_STAGE_COUNT_COLUMNS
    ).fillna(False)
