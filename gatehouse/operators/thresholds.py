"""Single-pass evaluation of a rule at multiple thresholds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    try_divide,
)

from gatehouse.operators.columns import explode_alternatives


def count_by_threshold(
    df: DataFrame, predicates: Mapping[int, Column], **segments: Column
) -> DataFrame:
    """Return one row of counts per ``threshold`` in ``predicates``, even for empty input.

    Each filter in ``segments`` yields a struct describing its rows that match the threshold's
    predicate: ``n_rows``, distinct ``n_users``, and their ``share`` of the segment.
    Rows are pre-aggregated per account, so all the distinct counts share one shuffle.
    """

    def aggregate_per_user(name: str, in_segment: Column) -> Column:
        match_counts = array(
            *(count_if(in_segment & predicate) for predicate in predicates.values())
        )
        return struct(
            count_if(in_segment).alias("all"), match_counts.alias("passed")
        ).alias(name)

    def aggregate_totals(name: str, index: int) -> Column:
        n_matched = col(name)["passed"][index]
        return struct(
            coalesce(F.sum(n_matched), lit(0)).alias("n_rows"),
            count_if(n_matched > 0).alias("n_users"),
            try_divide(F.sum(n_matched), F.sum(col(name)["all"])).alias("share"),
        )

    user_counts = df.groupBy("user_id").agg(
        *(aggregate_per_user(name, segment) for name, segment in segments.items())
    )
    results = (
        {"threshold": lit(threshold)}
        | {name: aggregate_totals(name, index) for name in segments}
        for index, threshold in enumerate(predicates)
    )
    return user_counts.agg(explode_alternatives(*results))
