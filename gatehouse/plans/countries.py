"""Imputation of missing stored countries, which occur when producers parse the code NA as NaN."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, shiftright, upper

from gatehouse.functions.addresses import ipv4_to_long, is_ipv4, to_unsigned
from gatehouse.functions.aggregates import most_frequent
from gatehouse.operators.skew import salted_join
from gatehouse.schemas import LOGIN_KEY
from gatehouse.scratch import materialize, create_scratch_folder
from gatehouse.sinks.keyed_table import KeyedTable
from gatehouse.sinks.login_targets import LoginTargets
from gatehouse.sources.tables import read_log, read_table

# How an unquoted NaN from a producer is stored in a string column.
NAN_TEXT = '"NaN"'


def infer_subnet_countries(log: DataFrame) -> DataFrame:
    """Return the most frequent country per IPv4 ``subnet``, with total and matching row counts."""
    address = col("ip_text")
    valid_rows = log.where(is_ipv4(address) & col("country").rlike(r"\A[A-Za-z]{2}\z"))
    subnet = shiftright(ipv4_to_long(address), 8).alias("subnet")
    country_counts = valid_rows.groupBy(
        subnet, upper("country").alias("country")
    ).count()
    return country_counts.groupBy("subnet").agg(
        most_frequent(col("country"), col("count")).alias("country"),
        F.sum("count").alias("n_evidence"),
        F.max("count").alias("n_agreeing"),
    )


def impute_countries(table: KeyedTable, log: DataFrame) -> DataFrame:
    """Impute missing countries by subnet, and return a report of every row that lacked one.

    An imputed row takes precedence only over its original, so a later message still replaces it.
    """
    missing = materialize(
        table.read()
        .where(isnull("country") | (col("country") == NAN_TEXT))
        .withColumnRenamed("country", "old_country")
        .withColumn("subnet", shiftright(to_unsigned(col("ip_address")), 8))
    )
    imputed = materialize(
        salted_join(missing, infer_subnet_countries(log), ["subnet"], LOGIN_KEY, "left")
    )
    table.upsert_unique(
        imputed.where("country IS NOT NULL").withColumn("is_restored", lit(True))
    )
    stored = table.read().select(*LOGIN_KEY, "country")
    report = imputed.drop("country").join(stored, list(LOGIN_KEY))
    return report.select(
        *LOGIN_KEY, "old_country", "country", "n_evidence", "n_agreeing"
    ).fillna(0)


def restore_stored_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing countries in a copy of ``stored_logins`` using subnet data from the log.

    A country is left unchanged if the log has none for its subnet. No other data is modified.
    """
    targets = LoginTargets.under(spark, output_dir or create_scratch_folder(spark))
    targets.adopt(read_table(spark, data_dir, "stored_logins"))
    return impute_countries(targets.table, read_log(spark, data_dir))
