"""Apache Cassandra sink for the keyed login table.

Requires the Spark Cassandra Connector on the classpath, registered both as a catalog and as a
session extension. The extension provides the ``writetime`` SQL function.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from gatehouse.operators.latest import latest_per_key
from gatehouse.schemas import (
    CLEAN_COLUMNS,
    CLEAN_LOGIN_SCHEMA,
    LOGIN_KEY,
    VALUE_COLUMNS,
)

_WRITE_TIME_COL = "write_time"

# Size of the write time range reserved for backfilled rows, just below the range for messages.
LOG_SPAN = 2**40


@dataclass(frozen=True)
class CassandraLoginTable:
    """A login table that uses each row's offset as its Cassandra write time.

    The highest offset wins regardless of write order or retries, and takes precedence over all
    backfilled rows. ``write_time_base`` is added to each offset. It is recorded in the table
    comment on first use, and must make all new write times later than those of existing rows.
    """

    spark: SparkSession
    catalog: str
    keyspace: str
    table: str
    write_time_base: int = LOG_SPAN

    @property
    def name(self) -> str:
        return f"`{self.catalog}`.`{self.keyspace}`.`{self.table}`"

    def create_statement(self) -> str:
        columns = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_LOGIN_SCHEMA
        )
        partition_key, clustering_key = LOGIN_KEY
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING cassandra "
            f"PARTITIONED BY ({partition_key}) "
            f"TBLPROPERTIES (clustering_key = '{clustering_key}.asc')"
        )

    def create(self) -> None:
        """Create the table if needed. Fail fast if existing rows would shadow new writes."""
        self.spark.sql(self.create_statement())
        table_comment = f"write times from {self.write_time_base}"
        if self.spark.catalog.getTable(self.name).description == table_comment:
            return
        write_times = ", ".join(f"writetime({name})" for name in VALUE_COLUMNS)
        [(max_write_time,)] = self.spark.sql(
            f"SELECT max(greatest({write_times})) FROM {self.name}"
        ).collect()
        if (
            max_write_time is not None
            and max_write_time >= self.write_time_base - LOG_SPAN
        ):
            raise ValueError(
                f"writes would lose to the rows in {self.name}: "
                f"the write time base must be above {max_write_time + LOG_SPAN}"
            )
        self.spark.sql(f"COMMENT ON TABLE {self.name} IS '{table_comment}'")

    def rows_to_write(self, logins_df: DataFrame) -> DataFrame:
        """Keep the latest row per key so a hot account doesn't overload its Cassandra partition."""
        arrival_order = coalesce("msg_offset", col("row_index") - LOG_SPAN)
        write_time = (arrival_order + self.write_time_base).alias(_WRITE_TIME_COL)
        return latest_per_key(
            logins_df.select(*CLEAN_COLUMNS, write_time), LOGIN_KEY, [_WRITE_TIME_COL]
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert a batch. ``label`` is unused because writes are already idempotent."""
        self.rows_to_write(df).writeTo(self.name).option(
            "writetime", _WRITE_TIME_COL
        ).append()

    upsert_unique = upsert

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*CLEAN_COLUMNS)
