"""Account takeover detection for the archived log and the live stream."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    shiftright,
    unix_millis,
    when,
    xxhash64,
)

from gatehouse import files
from gatehouse.functions.fields import (
    browser_name,
    failed,
    is_from_attack_ip,
    is_successful_login,
)
from gatehouse.functions.times import DAY, HOUR, to_millis
from gatehouse.models.training import (
    HELD_OUT_FROM,
    to_category,
    fit_classifier,
    is_held_out,
    log2_bucket,
    evaluate_ranking,
    report_metrics,
    with_score,
)
from gatehouse.operators.cleaning import (
    accepted,
    accepted_messages,
    validate_records,
    clean_records,
)
from gatehouse.operators.log_rows import filter_valid_login_times
from gatehouse.operators.ordered import max_before, min_before, with_running
from gatehouse.schemas import DOUBLE, BOOLEAN, LONG, MESSAGE_ID_SCHEMA, build_schema
from gatehouse.scratch import materialize, create_scratch_folder, write_and_read
from gatehouse.sources.tables import read_log
from gatehouse.streaming.job import StreamJob

LABEL = "is_account_takeover"
_LOGIN_ATTRIBUTES = ("country", "asn", "agent", "ip_text")


def _with_history(log: DataFrame) -> DataFrame:
    """Add strictly earlier account history to attempts with a valid time, without using labels."""
    time_ms = col("time_ms")
    attempts = filter_valid_login_times(log).select(
        "row_index",
        "user_id",
        "login_time",
        "country",
        "asn",
        "ip_text",
        "device_type",
        LABEL,
        unix_millis("login_time").alias("time_ms"),
        xxhash64("user_agent_string").alias("agent"),
        browser_name().alias("browser"),
        failed().alias("is_failure"),
        is_from_attack_ip().alias("is_attack"),
    )
    success_time = when(~col("is_failure") & isnotnull("user_id"), time_ms)
    # Successes sort first on timestamp ties, so their history excludes simultaneous failures.
    history = with_running(
        attempts,
        ["user_id"],
        ["time_ms", "is_failure", "row_index"],
        first_success=min_before(success_time),
        last_failure=max_before(when(col("is_failure"), time_ms)),
        **{
            f"first_{attr}": min_before(success_time, sharing=attr)
            for attr in _LOGIN_ATTRIBUTES
        },
    )
    age_ms = time_ms - col("first_success")
    since_failure_ms = time_ms - col("last_failure")
    seen_flags = (
        coalesce(col(f"first_{attr}") < time_ms, lit(False))
        for attr in _LOGIN_ATTRIBUTES
    )
    return history.select(
        *(
            name
            for name in attempts.columns
            if name not in ("agent", "ip_text", "time_ms")
        ),
        when(age_ms > 0, log2_bucket(age_ms / to_millis(DAY))).alias("account_age"),
        when(~col("is_failure"), since_failure_ms <= to_millis(HOUR)).alias(
            "follows_failure"
        ),
        to_category(*seen_flags).alias("known_traits"),
    )


def _build_history_features() -> dict[str, Column]:
    def category_if_success(*cols: Column | str) -> Column:
        return when(~col("is_failure"), to_category(*cols))

    return {
        "outcome": to_category("is_failure", "is_attack"),
        "novelty": category_if_success("known_traits", isnull("account_age")),
        "novelty_by_age": category_if_success("known_traits", "account_age"),
        "follows_failure": category_if_success("follows_failure"),
        "country": category_if_success("country"),
        "network": category_if_success("asn"),
        "client": category_if_success("browser", "device_type"),
    }


def _score_attempts(attempts: DataFrame, model: PipelineModel) -> DataFrame:
    scored = with_score(attempts, model, _build_history_features(), "takeover_score")
    return scored.select("row_index", LABEL, "takeover_score")


def score_takeovers(
    log: DataFrame, folder: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Train on earlier logins and score the holdout set. Save the model, scores and metrics."""
    attempts = materialize(_with_history(log))
    held_out = is_held_out(held_out_from)
    model = fit_classifier(
        attempts.where(~held_out), LABEL, _build_history_features(), f"{folder}/model"
    )
    scored = write_and_read(
        _score_attempts(attempts.where(held_out), model), f"{folder}/scores"
    )
    report_metrics(
        evaluate_ranking(scored, LABEL, "takeover_score", lit("all")), folder
    )
    return scored


def rescore_takeovers(log: DataFrame, folder: str, since: date) -> DataFrame:
    """Score an updated log's logins from ``since`` onward with the model saved in ``folder``."""
    model = PipelineModel.load(f"{folder}/model")
    return _score_attempts(_with_history(log).where(is_held_out(since)), model)


def takeover_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each held-out login's takeover probability from its context and account history.

    The model is trained on logins before ``HELD_OUT_FROM`` with a non-null takeover flag. A
    null flag is treated as unlabelled rather than filled with its default.
    """
    return score_takeovers(
        read_log(spark, data_dir), output_dir or create_scratch_folder(spark)
    )


def _build_live_features() -> dict[str, Column]:
    """Build features from only the clean columns, which the archive and the stream share."""
    context = {
        "country": to_category("country"),
        "network": to_category("asn"),
        "subnet": to_category(shiftright("ip_address", 8)),
        "client": to_category("browser_name", "os_name", "device_type"),
        "hour": to_category("login_hour"),
    }
    features = {
        name: when(is_successful_login(), value) for name, value in context.items()
    }
    return features | {"outcome": to_category("login_successful", "is_attack_ip")}


def _select_clean_columns(
    validated_df: DataFrame, held_out_from: date, *keep: str
) -> DataFrame:
    """Select the clean columns, the raw takeover flag, the holdout flag and ``keep``."""
    held_out = is_held_out(held_out_from).alias("is_held_out")
    return clean_records(
        validated_df, keep=[col(LABEL).alias("takeover_label"), held_out, *keep]
    )


def train_live_model(
    log: DataFrame, path: str, held_out_from: date = HELD_OUT_FROM
) -> None:
    """Train and save a model for ``TakeoverScores``, using log rows that pass validation."""
    train_df = _select_clean_columns(
        accepted(validate_records(log)), held_out_from
    ).where("NOT is_held_out")
    fit_classifier(train_df, "takeover_label", _build_live_features(), path)


class TakeoverScores(StreamJob):
    """Stateless streaming job that appends a saved model's score for each accepted message."""

    schema = build_schema(
        MESSAGE_ID_SCHEMA,
        user_id=LONG,
        is_held_out=BOOLEAN,
        takeover_label=BOOLEAN,
        takeover_score=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: str,
        held_out_from: date = HELD_OUT_FROM,
    ):
        super().__init__(spark, folder)
        self.model = PipelineModel.load(model)
        self.held_out_from = held_out_from

    def transform(self, messages: DataFrame) -> DataFrame:
        logins = _select_clean_columns(
            accepted_messages(messages), self.held_out_from, *MESSAGE_ID_SCHEMA.names
        )
        scored = with_score(
            logins, self.model, _build_live_features(), "takeover_score"
        )
        return scored.select(*self.schema.names)


def stream_takeover_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the archive's clean columns, then score the topic's logins as they arrive.

    Messages are scored independently, so identical payloads get the same score in any batch. A
    restart reuses the saved model without retraining and scores only new messages.
    """
    folder = output_dir or create_scratch_folder(spark)
    model_path = f"{folder}/model"
    files.write_if_absent(
        spark,
        model_path,
        lambda path: train_live_model(read_log(spark, data_dir), path),
    )
    return TakeoverScores.over_table(spark, data_dir, folder, model=model_path).drop(
        "partition_no"
    )
