"""Familiarity of a login's context, based on the account's prior successful logins."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from gatehouse.functions.fields import browser_name, os_name
from gatehouse.operators.labels import LabelLookup, count_labels
from gatehouse.operators.log_rows import successful_logins
from gatehouse.operators.ordered import OrderedGroups, count_before
from gatehouse.operators.thresholds import count_by_threshold
from gatehouse.scratch import materialize
from gatehouse.sources.tables import read_log


def _context_features() -> dict[str, Column]:
    return {
        "country": col("country"),
        "asn": col("asn"),
        "device_type": col("device_type"),
        "browser": browser_name(),
    }


def _group_logins_by_user(
    log: DataFrame, features: Mapping[str, Column], *extra_cols: str
) -> OrderedGroups:
    columns = (value.alias(name) for name, value in features.items())
    logins = successful_logins(log).select(
        "row_index", "user_id", "login_time", *columns, *extra_cols
    )
    return OrderedGroups.of(logins, ["user_id"], ["login_time", "row_index"])


def _count_prior_logins(
    logins: OrderedGroups, features: Mapping[str, Column]
) -> DataFrame:
    """Add prior login counts: ``n_earlier`` (total) and ``n_same_<feature>`` (same value)."""
    same_value_counts = {
        f"n_same_{name}": count_before(sharing=name) for name in features
    }
    return logins.with_running(n_earlier=count_before(), **same_value_counts).rows


def flag_new_context(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return successful logins with a ``new_<feature>`` flag per feature and their sum ``n_new``.

    Null values and an account's first login are never flagged as new.
    """
    features = _context_features()
    flags = {
        f"new_{name}": expr(
            f"n_earlier > 0 AND {name} IS NOT NULL AND n_same_{name} = 0"
        )
        for name in features
    }
    n_new = sum(col(flag).cast("int") for flag in flags).alias("n_new")
    flagged = _count_prior_logins(
        _group_logins_by_user(log, features, *extra_cols), features
    ).withColumns(flags)
    return flagged.select(
        "row_index", "user_id", "login_time", "n_earlier", *flags, n_new, *extra_cols
    )


def unfamiliar_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful logins from a country, ASN, device type or browser new to the account.

    These are candidates for a second-factor challenge. Each is compared only with the account's
    earlier successful logins, so later logins never change a row.
    """
    return flag_new_context(read_log(spark, data_dir)).where("n_new > 0")


def backtest_challenges(log: DataFrame) -> DataFrame:
    """Backtest challenging logins with at least ``min_new`` new features, one row per threshold."""
    is_takeover = col("is_account_takeover")
    challenged = count_by_threshold(
        flag_new_context(log, "is_account_takeover"),
        {
            min_new: col("n_new") >= min_new
            for min_new in range(len(_context_features()) + 1)
        },
        logins=lit(True),
        takeovers=is_takeover,
        owner_logins=~is_takeover,
    )
    return challenged.selectExpr(
        "threshold AS min_new",
        "logins.n_rows AS n_challenged",
        "takeovers.n_rows AS n_takeovers_caught",
        "owner_logins.n_rows AS n_owner_challenges",
        "owner_logins.n_users AS n_owners_bothered",
        "takeovers.share AS catch_rate",
        "owner_logins.share AS false_alarm_rate",
    )


def challenge_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detected takeovers with false positives for each new-feature threshold.

    Use it to choose when to require a second factor. Rates are relative to challenging every
    login, and logins with a null takeover flag count as neither takeovers nor owner logins.
    """
    return backtest_challenges(read_log(spark, data_dir))


def score_logins(log: DataFrame) -> DataFrame:
    """Compute a ``risk_score`` for every successful login. An account's first login scores 1."""
    # Encode each value as a string label. The prefix distinguishes an empty string from null.
    features = {
        name: coalesce(concat(lit("="), value.cast("string")), lit(""))
        for name, value in (_context_features() | {"system": os_name()}).items()
    }
    logins = _group_logins_by_user(log, features)
    labels = {name: col(name) for name in features}
    counts = LabelLookup(materialize(count_labels(logins.rows, labels)), "n_rows")
    n_logins = logins.hot.n_rows

    def likelihood_ratio(name: str) -> Column:
        global_freq = col(f"{name}_n_rows") / n_logins
        return (
            global_freq * (col("n_earlier") + 1) / (col(f"n_same_{name}") + global_freq)
        )

    risk_score = math.prod(map(likelihood_ratio, features)).alias("risk_score")
    scored = counts.attach(
        _count_prior_logins(logins, features), labels, spread_by=["row_index"]
    )
    return scored.select("row_index", "user_id", "n_earlier", risk_score)


def login_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each successful login is for its account, relative to all accounts.

    The score is the product, over five features, of the value's global frequency divided by its
    smoothed frequency in the account's prior logins (Freeman et al., "Who Are You?", NDSS 2016).
    """
    return score_logins(read_log(spark, data_dir))
