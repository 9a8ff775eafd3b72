"""Streaming jobs that enrich messages with precomputed lookup data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    map_contains_key,
    map_from_entries,
    map_values,
    struct,
    when,
)

from gatehouse import files
from gatehouse.functions.fields import is_successful_login
from gatehouse.functions.times import hour_of_day
from gatehouse.operators.cleaning import accepted_messages
from gatehouse.operators.messages import decode
from gatehouse.operators.skew import HotKeys
from gatehouse.plans.categories import (
    INDEX_COLUMNS,
    TEXT_FIELDS,
    CategoryEncoder,
    fit_dictionaries,
    load_dictionaries,
)
from gatehouse.schemas import INT, LONG, MESSAGE_ID_SCHEMA, STRING, build_schema
from gatehouse.scratch import cached, materialize, create_scratch_folder
from gatehouse.sources.tables import read_log, read_table
from gatehouse.streaming.job import StreamJob


class CategoryEncodingJob(StreamJob):
    """Encodes each message's categorical features with saved dictionaries and appends the indexes."""

    schema = build_schema(
        MESSAGE_ID_SCHEMA, **dict.fromkeys(INDEX_COLUMNS.values(), LONG), n_unknown=INT
    )

    def __init__(self, spark: SparkSession, folder: str, dictionaries: str):
        super().__init__(spark, folder)
        self._encoder = CategoryEncoder(load_dictionaries(spark, dictionaries))

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode(messages, TEXT_FIELDS).select(
            *MESSAGE_ID_SCHEMA.names, *TEXT_FIELDS
        )

    def finish(self, batch: DataFrame, label: str) -> None:
        with cached(batch) as features:
            self.output.append(
                self._encoder.encode(features, *MESSAGE_ID_SCHEMA.names), label
            )


def category_index_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the topic's messages with dictionaries fitted on the log.

    The stream never updates the dictionaries, so a model's indexes stay stable. A restart reuses
    the saved dictionaries. When ``n_unknown`` rises, refit them in a new folder.
    """
    folder = output_dir or create_scratch_folder(spark)
    dictionary_dir = f"{folder}/dictionaries"
    files.write_if_absent(
        spark,
        dictionary_dir,
        lambda path: fit_dictionaries(read_log(spark, data_dir), path),
    )
    encoded = CategoryEncodingJob.over_table(
        spark, data_dir, folder, dictionaries=dictionary_dir
    )
    return encoded.drop("partition_no")


class ContextCheckJob(StreamJob):
    """Checks each successful login against its account's stored logins and appends a verdict.

    The keyed table is aggregated once at startup into a per-account ``networks`` map of hour to ASN.
    """

    schema = build_schema(
        MESSAGE_ID_SCHEMA,
        user_id=LONG,
        login_hour=INT,
        asn=INT,
        stored_asn=INT,
        verdict=STRING,
    )

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame):
        super().__init__(spark, folder)
        networks = map_from_entries(collect_set(struct("login_hour", "asn")))
        self._accounts = materialize(
            stored.groupBy("user_id").agg(networks.alias("networks"))
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        logins = accepted_messages(messages, ["asn", "login_successful"]).where(
            is_successful_login()
        )
        hour = hour_of_day(col("login_time")).alias("login_hour")
        return logins.select(*MESSAGE_ID_SCHEMA.names, "user_id", hour, "asn")

    def finish(self, batch: DataFrame, label: str) -> None:
        networks = col("networks")
        asn = col("asn")
        hour = col("login_hour")
        verdict = (
            when(networks.isNull(), "unknown_user")
            .when(array_position(map_values(networks), asn) == 0, "new_network")
            .when(~map_contains_key(networks, hour), "new_hour")
            .otherwise("familiar")
        )
        with cached(batch) as logins:
            hot_keys = HotKeys.find(logins, "user_id")
            users = logins.select("user_id").distinct()
            accounts = self._accounts.join(users, "user_id", "left_semi")
            enriched = hot_keys.join(logins, accounts, ["msg_offset"], "left")
            verdicts = enriched.withColumns(
                {"stored_asn": networks[hour], "verdict": verdict}
            )
            self.output.append(verdicts, label)


def stream_stored_context_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each live login's account, network and hour against ``stored_logins``.

    The ``verdict`` is the first match among ``unknown_user``, ``new_network``, ``new_hour``
    and ``familiar``. This is a basic risk check that requires only the keyed table.
    """
    stored = read_table(spark, data_dir, "stored_logins")
    return ContextCheckJob.over_table(spark, data_dir, output_dir, stored=stored).drop(
        "partition_no"
    )
