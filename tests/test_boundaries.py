"""Boundary tests for reports, using synthetic logins and hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from gatehouse.catalog import discover_jobs
from tests.comparing import rows_of
from tests.made_up import (
    START_TIME,
    make_login,
    message,
    format_timestamp,
    write_tables,
)


def time(**since_start):
    return START_TIME + timedelta(**since_start)


def at(instant, **overrides):
    return make_login(login_timestamp=format_timestamp(instant), **overrides)


def make_failed_login(instant, **overrides):
    return at(instant, login_successful=False, **overrides)


@pytest.fixture
def report(spark, tmp_path):
    """Provide a job runner returning selected columns as sorted tuples. Log rows are indexed from 0."""

    def run_report(job_name, columns, log=(), **tables):
        indexed_rows = [row | {"row_index": index} for index, row in enumerate(log)]
        result_df = discover_jobs()[job_name](
            spark, write_tables(tmp_path, login_log=indexed_rows, **tables)
        )
        rows = rows_of(result_df.select(columns.split()).orderBy(columns.split()))
        return [tuple(row.values()) for row in rows]

    return run_report


def test_gap_of_exactly_five_minutes_continues_burst(report):
    log = [
        make_failed_login(time(minutes=5 * n), user_id=user)
        for user in (1, 2)
        for n in range(5)
    ]
    log += [
        at(time(minutes=25), user_id=1),
        at(time(minutes=25, milliseconds=1), user_id=2),
    ]
    log += [
        make_failed_login(time(minutes=5 * n, milliseconds=n // 4), user_id=3)
        for n in range(5)
    ]
    log += [
        make_failed_login(time(hours=24, minutes=n - 2), user_id=4, ip_text=None)
        for n in range(5)
    ]
    columns = "user_id burst_start burst_end n_failures n_addresses first_success_at"
    assert report("brute_force_bursts", columns, log) == [
        (1, START_TIME, time(minutes=20), 5, 1, time(minutes=25)),
        (2, START_TIME, time(minutes=20), 5, 1, None),
        (4, time(hours=24, minutes=-2), time(hours=24, minutes=2), 5, 0, None),
    ]


def test_country_hop_requires_gap_of_at_most_two_hours(report):
    log = [
        at(START_TIME, country="fi"),
        at(time(hours=2), country="NA"),
        at(time(hours=4, milliseconds=1), country="SE"),
        make_failed_login(time(hours=4, milliseconds=1), country="DK"),
        at(time(hours=4, milliseconds=1), country="NO", login_successful=None),
        at(time(hours=5), country="no"),
    ]
    assert report(
        "country_hops", "row_index previous_index previous_country gap_ms", log
    ) == [
        (1, 0, "FI", 7_200_000),
        (4, 2, "SE", 0),
    ]


def test_takeover_lookback_covers_24_hours_and_excludes_takeover_timestamp(report):
    takeover_time = time(hours=48)
    log = [
        at(takeover_time, is_account_takeover=True),
        *(
            make_failed_login(time(hours=24, milliseconds=offset_ms))
            for offset_ms in (-1, 0, 1)
        ),
        make_failed_login(takeover_time),
        at(time(hours=1), country="SE"),
        at(time(hours=1), country="NO"),
        at(time(hours=2), is_account_takeover=None),
        at(takeover_time),
        at(time(hours=49)),
    ]
    columns = "row_index previous_owner_index previous_owner_country next_owner_time failures_24h"
    assert report("takeover_context", columns, log) == [(0, 6, "NO", time(hours=49), 2)]


def test_spike_requires_168_hours_of_history_and_over_ten_times_baseline(report):
    failure_counts = {
        "AA": {167: 10},
        "BB": {168: 10},
        "CC": {168: 9},
        "DD": {0: 168, 168: 10},
        "EE": {0: 168, 168: 11},
        "FF": {0: 168, 169: 10},
    }
    log = [
        make_failed_login(time(hours=hour, minutes=30), country=country)
        for country, hourly_counts in failure_counts.items()
        for hour, n_failures in hourly_counts.items()
        for _ in range(n_failures)
    ]
    assert report(
        "failure_spike_hours", "country hour_start n_failures baseline", log
    ) == [
        ("BB", time(hours=168), 10, 0.0),
        ("EE", time(hours=168), 11, 1.0),
        ("FF", time(hours=169), 10, 0.0),
    ]


def test_attack_ip_ranges_merge_at_gap_16_and_split_at_gap_17(report):
    log = [
        make_login(ip_text=ip, is_attack_ip=True)
        for ip in ("10.0.0.250", "10.0.1.10", "10.0.1.27")
    ]
    log += [
        make_login(ip_text=ip, is_attack_ip=None)
        for ip in ("10.0.1.0", "10.0.1.10", "10.0.1.11")
    ]
    assert report(
        "attack_address_ranges", "first_ip last_ip n_attack_rows n_other_rows", log
    ) == [
        ("10.0.0.250", "10.0.1.10", 2, 2),
        ("10.0.1.27", "10.0.1.27", 1, 0),
    ]


def test_risk_score_decreases_for_known_country_and_increases_for_new_country(report):
    log = [make_login(), make_login(), make_login(country=None), make_login(user_id=2)]
    # Only the country varies: 3/4 * 2 / (1 + 3/4) if seen before, 1/4 * 3 / (0 + 1/4) if new.
    scores = [
        score for _, score in report("login_risk_scores", "row_index risk_score", log)
    ]
    assert scores == pytest.approx([1, 6 / 7, 3, 1])


def test_percentiles_interpolate_between_valid_measurements(report):
    latencies = [10.0, 20.0, 20.0, 120.0, None, 0.0, -5.0, float("nan"), float("inf")]
    log = [make_login(round_trip_ms=latency) for latency in latencies] + [
        make_login(country=None, round_trip_ms=0.0)
    ]
    columns = "n_attempts n_measured p50_ms p95_ms p99_ms max_ms"
    unmeasured, measured = report("round_trip_percentiles", columns, log)
    assert unmeasured == (1, 0, None, None, None, None)
    assert measured == pytest.approx((9, 4, 20, 105, 117, 120))


def test_lockout_lasts_exactly_fifteen_minutes(report):
    log = [make_failed_login(START_TIME, is_attack_ip=True)] * 3
    log += [at(time(minutes=15)), at(time(minutes=15, milliseconds=1))]
    log += [at(time(milliseconds=1), is_attack_ip=True, is_account_takeover=True)]
    columns = "max_failures n_refused n_attacks_refused n_takeovers_stopped n_owners_locked_out"
    assert report("lockout_rule_backtest", columns, log)[:2] == [
        (3, 2, 1, 1, 1),
        (5, 0, 0, 0, 0),
    ]


def test_account_with_only_failed_logins_is_dormant(report):
    stored_logins = [
        {"user_id": user, "login_hour": hour}
        for user in (1, 2, 3)
        for hour in range(user)
    ]
    log = [
        make_login(user_id=1, login_timestamp=None, login_successful=None),
        make_failed_login(START_TIME, user_id=2),
    ]
    columns = "user_id n_stored_hours n_failures last_attempt_at"
    actual = report("dormant_accounts", columns, log, stored_logins=stored_logins)
    assert actual == [(2, 2, 1, START_TIME), (3, 3, 0, None)]


def test_delivery_delays_exclude_messages_sent_before_login(report):
    messages = [
        message(n, at(time(hours=1)), time(hours=1, seconds=n)) for n in (-1, 0, 2)
    ]
    actual = report(
        "delivery_delays", "sent_date p50_ms max_ms", login_messages=messages
    )
    assert actual == [(date(2025, 3, 3), 1000.0, 2000.0)]


def test_backfill_differences_compare_only_latest_record_per_key(report):
    log = [
        make_login(user_id=1, asn=7),
        make_login(user_id=1),
        make_login(user_id=2),
        make_login(user_id=3),
    ]
    rows = [
        make_login(user_id=1),
        make_login(user_id=2, country=None, asn=7),
        make_login(user_id=4),
    ]
    messages = [message(*offset_and_row) for offset_and_row in enumerate(rows)]
    actual = report(
        "backfill_differences",
        "user_id status different_columns",
        log,
        login_messages=messages,
    )
    assert actual == [
        (2, "different", "country,asn"),
        (3, "only_in_log", None),
        (4, "only_in_topic", None),
    ]
