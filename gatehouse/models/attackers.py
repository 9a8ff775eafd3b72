"""Classify attack traffic when the list of known attacker IPs is missing or stale."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from gatehouse.functions.addresses import subnet_prefix
from gatehouse.functions.fields import browser_name, failed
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
from gatehouse.operators.log_rows import filter_valid_login_times
from gatehouse.operators.skew import HotKeys
from gatehouse.scratch import create_scratch_folder, write_and_read
from gatehouse.sources.tables import read_log

LABEL = "is_attack_ip"


def _build_address_profiles(attempts: DataFrame, in_holdout: Column) -> DataFrame:
    """Aggregate activity per IP before and after the cutoff, using only pre-cutoff labels."""
    known_label = when(~in_holdout, col(LABEL))
    return attempts.groupBy("ip_text", in_holdout.alias("is_later")).agg(
        count_if(failed()).alias("n_failed"),
        count_if(~failed()).alias("n_succeeded"),
        count_distinct(when(failed(), col("user_id"))).alias("n_targets"),
        count(known_label).alias("n_labelled"),
        count_if(known_label).alias("n_flagged"),
    )


def _with_profiles(
    attempts: DataFrame, profiles: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    count_columns = ("n_failed", "n_succeeded", "n_labelled", "n_flagged")
    totals = profiles.groupBy("ip_text").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("n_targets").alias("n_targets"),
    )
    return hot_keys.join(attempts, totals, ["row_index"], "left")


def _build_features() -> dict[str, Column]:
    n_failed = col("n_failed")
    n_succeeded = col("n_succeeded")
    return {
        "failure_odds": F.log((n_failed + 1) / (n_succeeded + 1)),
        "volume": to_category(log2_bucket(n_failed), log2_bucket(n_succeeded)),
        "targets": to_category(log2_bucket(col("n_targets"))),
        "outcome": to_category("login_successful"),
        "country": to_category("country"),
        "network": to_category("asn"),
        "subnet": to_category(subnet_prefix(col("ip_text"))),
        "client": to_category(browser_name(), "device_type"),
    }


def _score_attempts(profiled: DataFrame, model: PipelineModel) -> DataFrame:
    scored = with_score(profiled, model, _build_features(), "opinion")
    return scored.fillna(0, ["n_labelled", "n_flagged"]).select(
        "row_index",
        LABEL,
        (col("n_labelled") == 0).alias("is_new_address"),
        expr("(n_flagged + opinion) / (n_labelled + 1)").alias("attack_score"),
    )


def score_attackers(
    log: DataFrame, folder: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Train on pre-cutoff logins, score the holdout set, and save the model, scores and metrics.

    The model scores an IP address by its network, client and behaviour, and no holdout data leaks
    into training. If an address has labelled rows, the prediction is averaged with their labels
    as one additional observation.
    """
    attempts = filter_valid_login_times(log)
    in_holdout = is_held_out(held_out_from)
    profiles = write_and_read(
        _build_address_profiles(attempts, in_holdout), f"{folder}/addresses"
    )
    hot_keys = HotKeys.find(log, "ip_text")
    training = _with_profiles(
        attempts.where(~in_holdout), profiles.where("NOT is_later"), hot_keys
    )
    model = fit_classifier(training, LABEL, _build_features(), f"{folder}/model")

    held_out = _with_profiles(attempts.where(in_holdout), profiles, hot_keys)
    scored = write_and_read(_score_attempts(held_out, model), f"{folder}/scores")
    segment = when(col("is_new_address"), "new addresses").otherwise("known addresses")
    subsets = explode(array(lit("all"), segment))
    report_metrics(evaluate_ranking(scored, LABEL, "attack_score", subsets), folder)
    return scored


def rescore_attackers(log: DataFrame, folder: str, since: date) -> DataFrame:
    """Score an updated log's logins from ``since`` onwards with the model saved in ``folder``."""
    attempts = filter_valid_login_times(log)
    in_holdout = is_held_out(since)
    profiles = _build_address_profiles(attempts, in_holdout)
    hot_keys = HotKeys.find(log, "ip_text")
    model = PipelineModel.load(f"{folder}/model")
    return _score_attempts(
        _with_profiles(attempts.where(in_holdout), profiles, hot_keys), model
    )


def attack_ip_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the attack probability of each holdout login, including those from unseen IPs."""
    return score_attackers(
        read_log(spark, data_dir), output_dir or create_scratch_folder(spark)
    )
