"""Tests that the models are accurate on held-out traffic and free of target leakage."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from gatehouse.models import (
    anomalies,
    attackers,
    campaigns,
    devices,
    forecast,
    habits,
    round_trip,
    takeover,
)
from gatehouse.schemas import LOG_RECORD_SCHEMA
from gatehouse.sources.tables import read_log
from tests.comparing import parse_time, rows_of
from tests.made_up import START_TIME, frame, make_login, read_rows, format_timestamp

CUTOFF_TIME = datetime(2025, 4, 14, tzinfo=UTC)


def add_parsed_time(rows):
    return [row | {"time": parse_time(row["login_timestamp"])} for row in rows]


@pytest.fixture(scope="module")
def log(medium_dir):
    return add_parsed_time(read_rows(medium_dir, "login_log"))


def earlier(log):
    return [row for row in log if row["time"] and row["time"] < CUTOFF_TIME]


def filter_from_cutoff(log):
    return [row for row in log if row["time"] and row["time"] >= CUTOFF_TIME]


def values_by_row_index(rows, column):
    return {row["row_index"]: row[column] for row in rows}


def roc_area(rows, label_col, score_col):
    negatives = sorted(row[score_col] for row in rows if row[label_col] is False)
    positives = [row[score_col] for row in rows if row[label_col]]
    doubled_u_statistic = sum(
        bisect_left(negatives, value) + bisect_right(negatives, value)
        for value in positives
    )
    return doubled_u_statistic / 2 / len(positives) / len(negatives)


def mask_columns_from_cutoff(spark, data_dir, *columns):
    """Read the log with the given columns set to null at and after the cutoff."""
    is_before_cutoff = col("login_timestamp") < format_timestamp(CUTOFF_TIME)[:10]
    return read_log(spark, data_dir).withColumns(
        {c: when(is_before_cutoff, col(c)) for c in columns}
    )


def test_takeover_classifier_is_accurate_without_label_leakage(
    spark, medium_dir, log, tmp_path
):
    label_col = "is_account_takeover"
    score_col = "takeover_score"
    scored = rows_of(takeover.takeover_classifier(spark, medium_dir, str(tmp_path)))
    assert values_by_row_index(scored, label_col) == values_by_row_index(
        filter_from_cutoff(log), label_col
    )
    assert roc_area(scored, label_col, score_col) >= 0.9
    reported_auc = spark.read.parquet(str(tmp_path / "quality")).first().roc_area
    assert reported_auc == pytest.approx(
        roc_area(scored, label_col, score_col), abs=1e-3
    )
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 2
    rescored_df = takeover.rescore_takeovers(
        read_log(spark, medium_dir), str(tmp_path), CUTOFF_TIME.date()
    )
    assert values_by_row_index(rows_of(rescored_df), score_col) == values_by_row_index(
        scored, score_col
    )

    masked_df = mask_columns_from_cutoff(spark, medium_dir, label_col).withColumn(
        "row_index", -col("row_index")
    )
    masked_scores = rows_of(
        takeover.score_takeovers(masked_df, str(tmp_path / "blind"))
    )
    masked_scores = {
        -index: value
        for index, value in values_by_row_index(masked_scores, score_col).items()
    }
    assert masked_scores == pytest.approx(
        values_by_row_index(scored, score_col), abs=1e-6
    )


def test_attack_classifier_generalises_to_unseen_addresses(
    spark, medium_dir, log, tmp_path
):
    label_col = "is_attack_ip"
    score_col = "attack_score"
    scored = rows_of(attackers.attack_ip_classifier(spark, medium_dir, str(tmp_path)))
    training_ips = {
        row["ip_text"] for row in earlier(log) if row[label_col] is not None
    } - {None}
    is_new = {
        row["row_index"]: row["ip_text"] not in training_ips
        for row in filter_from_cutoff(log)
    }
    assert values_by_row_index(scored, "is_new_address") == is_new
    assert roc_area(scored, label_col, score_col) >= 0.9
    assert (
        roc_area([row for row in scored if row["is_new_address"]], label_col, score_col)
        >= 0.7
    )
    assert spark.read.parquet(str(tmp_path / "quality")).count() == 3
    rescored_df = attackers.rescore_attackers(
        read_log(spark, medium_dir), str(tmp_path), CUTOFF_TIME.date()
    )
    assert values_by_row_index(rows_of(rescored_df), score_col) == values_by_row_index(
        scored, score_col
    )

    masked_df = mask_columns_from_cutoff(
        spark, medium_dir, label_col, "is_account_takeover"
    )
    masked_scores = rows_of(
        attackers.score_attackers(masked_df, str(tmp_path / "blind"))
    )
    assert values_by_row_index(masked_scores, score_col) == pytest.approx(
        values_by_row_index(scored, score_col), abs=1e-6
    )


def test_post_cutoff_traffic_does_not_affect_attacker_model(spark, small_dir, tmp_path):
    log_dfs = {
        "all": read_log(spark, small_dir),
        "cut": mask_columns_from_cutoff(spark, small_dir, "ip_text"),
    }
    weights = []
    for name, log_df in log_dfs.items():
        attackers.score_attackers(log_df, str(tmp_path / name))
        model = PipelineModel.load(str(tmp_path / name / "model"))
        weights.append(model.stages[-1].coefficients.toArray())
    assert np.allclose(*weights, atol=1e-6)


def test_streaming_scores_rank_takeovers_and_match_for_duplicate_payloads(
    spark, medium_dir
):
    scored = rows_of(takeover.stream_takeover_scoring(spark, medium_dir))
    held_out = [row for row in scored if row["is_held_out"]]
    assert roc_area(held_out, "takeover_label", "takeover_score") >= 0.8
    payloads = {
        m["msg_offset"]: m["msg_value"] for m in read_rows(medium_dir, "login_messages")
    }
    payload_scores = {
        (payloads[row["msg_offset"]], row["takeover_score"]) for row in scored
    }
    assert len(payload_scores) == len(dict(payload_scores)) < len(scored)


def test_device_types_are_predicted_from_client_strings(spark, medium_dir, log):
    imputed = rows_of(devices.device_type_imputation(spark, medium_dir))
    training_indices = {
        row["row_index"] for row in earlier(log) if row["device_type"] is not None
    }
    held_out = [row for row in log if row["row_index"] not in training_indices]
    assert values_by_row_index(imputed, "device_type") == values_by_row_index(
        held_out, "device_type"
    )
    labelled = [row for row in imputed if row["device_type"]]
    assert mean(row["predicted_type"] == row["device_type"] for row in labelled) >= 0.95
    assert all(
        row["filled_type"] == (row["device_type"] or row["predicted_type"])
        for row in imputed
    )
    assert all(row["predicted_type"] for row in imputed)


@pytest.mark.parametrize("only_type", [None, "bot"])
def test_device_prediction_with_fewer_than_two_types(spark, tmp_path, only_type):
    rows = [
        make_login(0, device_type=only_type),
        make_login(1, device_type=None, user_agent_string=None),
    ]
    imputed = rows_of(
        devices.impute_devices(frame(spark, rows, LOG_RECORD_SCHEMA), str(tmp_path))
    )
    assert {row["filled_type"] for row in imputed} == {only_type}


def test_round_trip_model_outperforms_median_baseline(spark, medium_dir, log):
    scored = rows_of(round_trip.round_trip_model(spark, medium_dir))
    latencies = [row["round_trip_ms"] or 0 for row in earlier(log)]
    median_ms = median(latency for latency in latencies if 0 < latency < math.inf)
    measured = [row for row in scored if row["measured_ms"]]
    model_error = mean(
        abs(math.log(row["measured_ms"] / row["expected_ms"])) for row in measured
    )
    assert model_error <= 0.7 * mean(
        abs(math.log(row["measured_ms"] / median_ms)) for row in measured
    )
    assert all(
        (row["slowdown"] is None) == (row["measured_ms"] is None) for row in scored
    )


def test_saved_round_trip_model_reproduces_predictions(spark, odd_dir, tmp_path):
    scored = rows_of(round_trip.round_trip_model(spark, odd_dir, str(tmp_path)))
    model = PipelineModel.load(str(tmp_path / "model"))
    rescored = rows_of(round_trip.with_predictions(read_log(spark, odd_dir), model))
    assert (
        values_by_row_index(scored, "expected_ms").items()
        <= values_by_row_index(rescored, "expected_ms").items()
    )


@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (takeover.takeover_classifier, "takeover_score", 1),
        (attackers.attack_ip_classifier, "attack_score", 1),
        (round_trip.round_trip_model, "expected_ms", 1e6),
    ],
)
def test_edge_case_rows_get_valid_predictions(
    spark, odd_dir, odd_tables, job, column, highest
):
    predictions = values_by_row_index(rows_of(job(spark, odd_dir)), column)
    assert set(predictions) == {
        row["row_index"]
        for row in filter_from_cutoff(add_parsed_time(odd_tables["login_log"]))
    }
    assert all(0 < value <= highest for value in predictions.values())


def test_habit_clusters_are_compact_and_converged(spark, medium_dir, log, tmp_path):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in log:
        if (
            row["time"]
            and row["user_id"] is not None
            and row["login_successful"] is not False
        ):
            hourly_counts[row["user_id"]][row["time"].hour] += 1
    assignments = rows_of(habits.user_habit_clusters(spark, medium_dir, str(tmp_path)))
    expected_counts = {
        user: counts.sum()
        for user, counts in hourly_counts.items()
        if counts.sum() >= 10
    }
    assert {row["user_id"]: row["n_logins"] for row in assignments} == expected_counts

    profiles = np.array(
        [hourly_counts[row["user_id"]] / row["n_logins"] for row in assignments]
    )
    cluster_ids = np.array([row["cluster_no"] for row in assignments])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), cluster_ids]
    assert [row["distance"] for row in assignments] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert spark.read.parquet(str(tmp_path / "mean_profiles")).count() == 4


@pytest.mark.parametrize("hours", [[9] * 5, [9] * 30 + [1, 2], [9] * 60 + [1, 2, 3]])
def test_cluster_count_is_reduced_only_by_too_few_distinct_profiles(
    spark, tmp_path, hours
):
    rows = [
        make_login(
            user_id=user,
            login_timestamp=format_timestamp(START_TIME + timedelta(hours=hour)),
        )
        for user, hour in enumerate(hours)
    ]
    log_df = frame(spark, rows, LOG_RECORD_SCHEMA)
    path = str(tmp_path / "means")
    assignments = rows_of(habits.cluster_habits(log_df, path, min_logins=1))
    assert len({row["cluster_no"] for row in assignments}) == len(set(hours))
    assert {row["distance"] for row in assignments} == {0.0}


def test_forecast_outperforms_naive_baselines_without_lookahead(spark, medium_dir, log):
    hourly_counts = Counter(
        row["time"].replace(minute=0, second=0, microsecond=0)
        for row in log
        if row["time"]
    )
    forecast_rows = rows_of(
        forecast.login_volume_forecast(spark, medium_dir).orderBy("hour_start")
    )
    hour_starts = [
        CUTOFF_TIME + timedelta(hours=hour_offset) for hour_offset in range(336)
    ]
    last_week = [
        hourly_counts[start - timedelta(weeks=1)] for start in hour_starts[:168]
    ] * 2
    observed = [(start, hourly_counts[start]) for start in hour_starts]
    assert [(row["hour_start"], row["n_actual"]) for row in forecast_rows] == observed
    assert [row["n_last_week"] for row in forecast_rows] == last_week

    def mean_absolute_error(predictions):
        return mean(
            abs(value - hourly_counts[start])
            for value, start in zip(predictions, hour_starts)
        )

    predicted = [row["forecast"] for row in forecast_rows]
    assert mean_absolute_error(predicted) < min(
        mean_absolute_error(last_week), mean_absolute_error([mean(last_week)] * 336)
    )
    masked_forecast_df = forecast.forecast_traffic(
        mask_columns_from_cutoff(spark, medium_dir, "login_timestamp")
    )
    assert [
        row["forecast"] for row in rows_of(masked_forecast_df.orderBy("hour_start"))
    ] == predicted


def test_anomaly_scores_detect_attacks_without_labels(spark, medium_dir, log):
    unlabelled_df = read_log(spark, medium_dir).drop(
        "is_attack_ip", "is_account_takeover"
    )
    ranked = rows_of(anomalies.score_anomalies(unlabelled_df).orderBy("anomaly_rank"))
    assert [row["anomaly_rank"] for row in ranked] == list(range(1, len(log) + 1))
    scores = values_by_row_index(ranked, "anomaly_score")
    assert list(scores.values()) == sorted(scores.values(), reverse=True)
    scored = [row | {"score": scores[row["row_index"]]} for row in log]
    assert roc_area(scored, "is_attack_ip", "score") >= 0.8
    successful_logins = [row for row in scored if row["login_successful"]]
    assert roc_area(successful_logins, "is_account_takeover", "score") >= 0.7


def test_campaign_groups_addresses_with_no_shared_account(spark):
    # Synthetic attacks: (IP address, ASN, client, minute, target user).
    attacks = [
        ("10.1.1.1", 1, "probe 1.0", 59, 1),
        ("10.2.2.2", 1, "probe 2.0", 61, 2),
        ("10.2.2.9", 2, "probe 2.0", 9000, 3),
        ("10.3.3.3", 3, "probe 2.0", 9001, 3),
        ("10.4.4.4", 1, "fetch 1.0", 60, 1),
        ("10.5.5.5", 1, "probe 1.0", 5000, 1),
        ("10.6.6.6", None, None, 0, None),
        ("10.7.7.7", None, None, 0, None),
    ]
    rows = [
        make_login(
            row_index,
            ip_text=ip,
            asn=asn,
            browser_and_version=client,
            login_timestamp=format_timestamp(START_TIME + timedelta(minutes=minute)),
            user_id=target,
            is_attack_ip=True,
        )
        for row_index, (ip, asn, client, minute, target) in enumerate(attacks)
    ]
    assigned_df = campaigns.assign_campaigns(
        frame(spark, [*rows, make_login(8)], LOG_RECORD_SCHEMA)
    )
    assert values_by_row_index(rows_of(assigned_df), "campaign_id") == dict(
        enumerate([0, 0, 0, 0, 4, 5, 6, 7])
    )
    largest_campaign = rows_of(
        campaigns.summarise_campaigns(assigned_df).orderBy("campaign_id")
    )[0]
    count_cols = ("n_attempts", "n_addresses", "n_networks", "n_targeted_users")
    counts = [largest_campaign[name] for name in count_cols]
    assert (counts, largest_campaign["top_client"]) == ([4, 4, 3, 3], "probe 2.0")


def test_account_attacked_daily_does_not_merge_campaigns(spark):
    def make_attack(day: int, source: int, target: int) -> dict:
        return make_login(
            2 * day + source,
            ip_text=f"10.{day}.{source}.1",
            asn=source,
            login_timestamp=format_timestamp(START_TIME + timedelta(days=day)),
            user_id=target,
            is_attack_ip=True,
        )

    # Each day, two synthetic attackers share one target. The target changes only on the last day.
    rows = [
        make_attack(day, source, target=day // 9)
        for day in range(10)
        for source in (0, 1)
    ]
    assignments = rows_of(
        campaigns.assign_campaigns(frame(spark, rows, LOG_RECORD_SCHEMA))
    )
    assert values_by_row_index(assignments, "campaign_id") == {
        index: min(index, 18) for index in range(20)
    }


@pytest.mark.parametrize("n_strays", [2000, 20_000])
def test_campaigns_are_detected_in_dense_background_traffic(spark, n_strays):
    rng = random.Random(n_strays)
    # Synthetic attacks, each from a distinct subnet: (campaign, minute, ASN, tool).
    attacks = [
        (None, rng.uniform(0, 30_000), rng.randrange(10), rng.randrange(4))
        for _ in range(n_strays)
    ]
    attacks += [
        (n, 3000 * n + rng.uniform(0, 150), n, n % 4)
        for n in range(1, 9)
        for _ in range(120)
    ]
    rows = [
        make_login(
            row_index,
            ip_text=f"10.{row_index // 256}.{row_index % 256}.1",
            asn=asn,
            browser_and_version=f"tool{tool} {rng.randrange(3)}",
            login_timestamp=format_timestamp(START_TIME + timedelta(minutes=minute)),
            user_id=rng.choice([0, rng.randrange(n_strays)]),
            is_attack_ip=True,
        )
        for row_index, (_, minute, asn, tool) in enumerate(attacks)
    ]
    predicted = values_by_row_index(
        rows_of(campaigns.assign_campaigns(frame(spark, rows, LOG_RECORD_SCHEMA))),
        "campaign_id",
    )
    ground_truth = {
        row_index: attack[0] for row_index, attack in enumerate(attacks) if attack[0]
    }

    def count_pairs(labels):
        return sum(n * (n - 1) for n in Counter(labels).values())

    n_true_positives = count_pairs(
        (ground_truth[row_index], predicted[row_index]) for row_index in ground_truth
    )
    assert n_true_positives >= 0.85 * count_pairs(predicted.values())
    assert n_true_positives >= 0.95 * count_pairs(ground_truth.values())


def test_device_prediction_supports_many_classes(spark, tmp_path):
    device_types = [first + second for first in "abcdefgh" for second in "vwxyz"]
    rows = [
        make_login(
            login_timestamp=format_timestamp(time),
            device_type=name,
            user_agent_string=f"{name} {token}",
        )
        for name in device_types
        for time, token in (
            (START_TIME, "old"),
            (CUTOFF_TIME, "old"),
            (CUTOFF_TIME, "unseen"),
        )
    ]
    imputed = rows_of(
        devices.impute_devices(frame(spark, rows, LOG_RECORD_SCHEMA), str(tmp_path))
    )
    assert [row["predicted_type"] == row["device_type"] for row in imputed] == [
        True
    ] * 80


def test_forecast_uses_old_history(spark):
    hours = range(8 * 168 + 1, 19 * 168 + 1)
    rows = [
        make_login(
            login_timestamp=format_timestamp(CUTOFF_TIME - timedelta(hours=hour))
        )
        for hour in hours
    ] * 2
    predicted = rows_of(
        forecast.forecast_traffic(frame(spark, rows, LOG_RECORD_SCHEMA))
    )
    assert [row["forecast"] for row in predicted] == [2.0] * 336


def test_slowdown_is_relative_to_network_baseline(spark, tmp_path):
    latencies = [(1, 20.0)] * 600 + [(2, 2000.0)] * 200 + [(1, 9e6)] * 50
    rows = [make_login(asn=asn, round_trip_ms=latency) for asn, latency in latencies]
    rows += [
        row | {"login_timestamp": format_timestamp(CUTOFF_TIME)}
        for row in (rows[0], rows[600])
    ]
    scored = rows_of(
        round_trip.predict_round_trips(
            frame(spark, rows, LOG_RECORD_SCHEMA), str(tmp_path)
        )
    )
    assert [row["slowdown"] for row in scored] == pytest.approx([1, 1], abs=0.05)
