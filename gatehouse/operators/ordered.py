"""Running aggregates and row numbers over groups of any size.

A window function sends a whole group to one task, and one account or address can make up a third
of all logins. To handle this skew, hot keys are detected first. Other groups use a plain window.
Hot groups are split into blocks of consecutive rows, the window runs within each block, and one
carry row per block supplies the aggregate of the group's other blocks. The results are exact.

A task buffers its rows once for each window that it sorts, so the number of tasks scales with
the row count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from gatehouse.operators.columns import explode_alternatives
from gatehouse.operators.skew import HotKeys
from gatehouse.scratch import materialize

# These limit the size of the sample used to choose block boundaries.
_MAX_BLOCKS = 2**14
_SAMPLES_PER_BLOCK = 16

_BLOCK_COL = "_block"
_IS_ROW_COL = "_is_row"
_POSITION_COL = "_position"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over the rows strictly preceding, or following, each row in its group.

    With ``sharing``, the window is also partitioned by that column; nulls compare equal.
    """

    aggregate: Callable[[str], Column]
    value: Column
    after: bool = False
    sharing: str | None = None
    if_none: int | None = None

    def over(
        self,
        col_name: str,
        partition_cols: Iterable[str],
        order: Iterable[str],
        sort_prefix: Iterable[str] = (),
    ) -> Column:
        """Aggregate ``col_name`` over a window sorted by ascending ``sort_prefix``, then ``order``."""
        direction = desc if self.after else asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *sort_prefix, *map(direction, order)
        )
        return self.aggregate(col_name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def count_before(sharing: str | None = None) -> RunningAggregate:
    return RunningAggregate(F.sum, lit(1), sharing=sharing, if_none=0)


def sum_before(value: Column, sharing: str | None = None) -> RunningAggregate:
    return RunningAggregate(F.sum, value, sharing=sharing, if_none=0)


def sum_after(value: Column) -> RunningAggregate:
    return RunningAggregate(F.sum, value, after=True, if_none=0)


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(F.max, value)


def min_before(value: Column, sharing: str | None = None) -> RunningAggregate:
    return RunningAggregate(F.min, value, sharing=sharing)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(F.min, value, after=True)


def _block_number(df: DataFrame, sort_key: Column, hot_keys: HotKeys) -> Column:
    """Return a block number that splits hot rows into ascending ranges of similar size.

    It depends only on the row's ``sort_key``, so a retried task assigns the same blocks.
    """
    n_blocks = min(hot_keys.n_parts(hot_keys.n_hot_rows), _MAX_BLOCKS)
    sample_modulus = max(hot_keys.n_hot_rows // (n_blocks * _SAMPLES_PER_BLOCK), 1)
    sampled = df.where(hot_keys.is_hot() & (F.hash(sort_key) % sample_modulus == 0))
    sorted_keys = sort_array(collect_set(sort_key))
    boundaries_df = sampled.agg(
        F.filter(sorted_keys, lambda _, i: i % _SAMPLES_PER_BLOCK == 0).alias("edges")
    )
    # Serialize to JSON so the boundaries form a single literal regardless of their count and types.
    boundaries_json = boundaries_df.select(to_json("edges")).first()[0]
    boundaries = from_json(lit(boundaries_json), boundaries_df.schema["edges"].dataType)

    def advance_search(acc: Column, step: Column) -> Column:
        can_advance = get(boundaries, acc + step - 1) <= sort_key
        return when(can_advance, acc + step).otherwise(acc)

    # Binary search for the number of boundaries <= the sort key. Use a fold because the optimizer
    # can inline chained projections, doubling the expression size with every step.
    n_steps = max(len(json.loads(boundaries_json)), 1).bit_length()
    steps = [2**power for power in reversed(range(n_steps))]
    return when(hot_keys.is_hot(), F.aggregate(lit(steps), lit(0), advance_search))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered by ``order``, with hot groups split into blocks."""

    blocks: DataFrame
    hot: HotKeys
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Find and split hot groups, scanning ``df`` several times. Empty ``keys`` means one group.

        ``order`` should be unique within a group, since tied rows stay in the same block.
        """
        hot_keys = HotKeys.find(df, *keys, bounded=True)
        if hot_keys.n_hot_rows:
            df = df.withColumn(
                _BLOCK_COL, _block_number(df, struct(*keys, *order), hot_keys)
            )
        return cls(df, hot_keys, tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COL)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, blocks=self.blocks.where(condition))

    def group_within_blocks(self, *keys: str | Column) -> GroupedData:
        """Group by additional ``keys`` without a shuffle. A group may be split across blocks."""
        block_cols = [_BLOCK_COL] if self.hot.n_hot_rows else []
        return self.blocks.groupBy(*self.hot.on, *block_cols, *keys)

    def with_running(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add any number of running aggregates, all sharing a single shuffle."""
        df = self.blocks.withColumns(
            {name: spec.value for name, spec in columns.items()}
        )
        group_cols, sort_prefix = self.hot.on, ()
        if self.hot.n_hot_rows:
            # Carry rows have a null marker, so they sort first in either direction.
            marked = df.withColumn(_IS_ROW_COL, lit(True))
            df = marked.unionByName(
                self._carried(df, columns), allowMissingColumns=True
            )
            group_cols = (*group_cols, _BLOCK_COL)
            sort_prefix = (_IS_ROW_COL,)
        running_cols = {}
        for name, spec in columns.items():
            partition_cols = (*group_cols, spec.sharing) if spec.sharing else group_cols
            running_cols[name] = spec.over(
                name, partition_cols, self.order, sort_prefix
            )
            if spec.if_none is not None:
                running_cols[name] = coalesce(running_cols[name], lit(spec.if_none))
        df = (
            df.repartition(*self.hot.width, *group_cols) if group_cols else df
        ).withColumns(running_cols)
        return replace(
            self, blocks=df.where(_IS_ROW_COL).drop(_IS_ROW_COL) if sort_prefix else df
        )

    def _carried(
        self, df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Build each block's carry rows, which aggregate its group's preceding or following blocks.

        All ``sharing`` columns are handled in one pass. Each gets its own copy of a hot row, with
        the columns that belong to the others set to null so the aggregates ignore them.
        """
        keys, subkey_by_col = self.hot.on, {
            name: spec.sharing for name, spec in columns.items()
        }
        subkeys = list(dict.fromkeys(subkey_by_col.values()))
        subkey_cols = [name for name in subkeys if name]
        subkey_by_col |= {name: name for name in subkey_cols}
        projections = (
            {
                name: when(lit(col_subkey == subkey), col(name))
                for name, col_subkey in subkey_by_col.items()
            }
            for subkey in subkeys
        )
        block_totals = (
            df.where(self.hot.is_hot())
            .select(*keys, _BLOCK_COL, explode_alternatives(*projections))
            .groupBy(*keys, *subkey_cols, _BLOCK_COL)
            .agg(*(spec.aggregate(name).alias(name) for name, spec in columns.items()))
        )
        return block_totals.withColumns(
            {
                name: spec.over(name, [*keys, *subkey_cols], [_BLOCK_COL])
                for name, spec in columns.items()
            }
        )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and ordered by ``order``.

    ``df`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    return OrderedGroups.of(df, keys, order).with_running(**columns).rows


def with_row_number(df: DataFrame, output_col: str, start: int = 0) -> DataFrame:
    """Add consecutive row numbers in the current row order, without a shuffle.

    Sort first to number the rows by a column. Only one count per partition is collected.
    """
    position_cols = {
        _BLOCK_COL: spark_partition_id(),
        _POSITION_COL: monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(position_cols))
    partition_stats = sorted(
        indexed.groupBy(_BLOCK_COL).agg(F.min(_POSITION_COL), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][_BLOCK_COL] + 1 if partition_stats else 1)
    for partition_id, first_position, n_rows in partition_stats:
        offsets[partition_id] = start - first_position
        start += n_rows
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col(_BLOCK_COL)]
    return indexed.withColumn(output_col, col(_POSITION_COL) + offset).drop(
        *position_cols
    )
