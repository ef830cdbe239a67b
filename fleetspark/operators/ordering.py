"""Order-dependent computations that stay parallel under heavy key skew.

A window partitioned by machine sends all of a machine's rows to one task, and a fixed time bucket
only postpones the problem, because a bucket grows with the fleet. This module range-partitions
rows into *blocks* of about equal size instead. Windows run within a block, and only a few rows per
block cross the boundaries. The choice of boundaries affects load balance, never the result.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from fleetspark.functions.basics import any_of, nested_literal, evaluate_once
from fleetspark.functions.clock import ONE_DAY, interval_index
from fleetspark.functions.json_text import serialize
from fleetspark.session import using_settings
from fleetspark.sources.scratch import materialize

BLOCK = "block"
LEAD_IN = "lead_in"
RUN = "run"
_POSITION = "position_among_cuts"

# A task buffers its block once per sort, and chained windows require several sorts.
ROWS_PER_BLOCK = 500_000
MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 20

Aggregate = Callable[[Column | str], Column]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(value: Column | str) -> Column:
    """Return the last non-null value in preceding rows, for use with :meth:`Blocks.look_back`."""
    return last(value, ignorenulls=True)


def block_sized_tasks(materialized_df: DataFrame) -> AbstractContextManager[None]:
    """Configure Spark so each scan or shuffle task over this table gets about one block of rows.

    Spark's own shuffles use a fixed partition count, so partitions grow with the table. Unlike
    ``repartition``, these settings preserve map-side aggregation. They apply only to jobs that
    run inside the ``with`` statement.
    """
    spark = materialized_df.sparkSession
    required_tasks = math.ceil(materialized_df.count() / ROWS_PER_BLOCK)
    num_partitions = str(
        min(MAX_BLOCKS, max(spark.sparkContext.defaultParallelism, required_tasks))
    )
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return using_settings(spark, settings)


def _estimate_block_boundaries(positions: DataFrame, fan_out: int) -> list[dict]:
    """Estimate evenly spaced quantiles of the sort order, one per block, from a bounded sample."""
    row_count = max(positions.count(), 1)
    parallelism = positions.sparkSession.sparkContext.defaultParallelism
    block_count = min(
        MAX_BLOCKS, max(2 * parallelism, row_count * fan_out // ROWS_PER_BLOCK)
    )
    fraction = min(1.0, block_count * _SAMPLES_PER_BLOCK / row_count)
    # PySpark ignores the seed keyword unless fraction is also passed by keyword.
    sample_df = positions.sample(fraction=fraction, seed=0).limit(
        2 * block_count * _SAMPLES_PER_BLOCK
    )
    stride = max(1, min(_SAMPLES_PER_BLOCK, row_count // block_count))
    sorted_samples = sort_array(collect_list(struct("*")))
    boundaries = F.filter(sorted_samples, lambda _, index: index % stride == 0)
    return json.loads(sample_df.select(serialize(boundaries)).first()[0])


@dataclass(frozen=True)
class Blocks:
    """A skew-aware partitioning of rows into blocks, ordered by ``order`` within each key.

    A row with a hot key has a ``position``, and its block ID is the number of boundaries at or
    before that position. ``levels`` stores the boundaries as the levels of a binary search tree.
    Every other key is hashed to a single one of the remaining blocks.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_hot: Column
    position: Column
    levels: tuple[Column, ...]
    cut_count: int
    block_count: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: str | None, order: Sequence[str], fan_out: int = 1
    ) -> "Blocks":
        """Detect hot keys and their block boundaries. Without a key, all rows form one sequence.

        This scans ``rows`` twice, so pass a materialized table. Any table with a similar key
        distribution works. ``order`` is ascending and must be unique within each key. If a task
        expands each row into up to ``fan_out`` rows, blocks are smaller by that factor.
        """
        dtypes = dict(rows.dtypes)

        def to_sort_key(name: str) -> Column:
            return unix_micros(name) if dtypes[name] == "timestamp" else col(name)

        keys = (key,) if key else ()
        sort_columns = [to_sort_key(name).alias(name) for name in (*keys, *order)]
        positions = rows.select(*sort_columns)
        quantiles = _estimate_block_boundaries(positions, fan_out)
        boundaries, is_hot = quantiles, lit(True)
        if key:
            quantiles_per_key = Counter(quantile[key] for quantile in quantiles)
            boundaries = [
                quantile
                for quantile in quantiles
                if quantiles_per_key[quantile[key]] > 1
            ]
            hot_keys = {boundary[key] for boundary in boundaries}
            is_hot = when(isnull(key), None in hot_keys).otherwise(
                to_sort_key(key).isin(hot_keys - {None})
            )
        level_type = f"array<{positions.schema.simpleString()}>"
        strides = (
            1 << power for power in reversed(range(len(boundaries).bit_length()))
        )
        levels = tuple(
            nested_literal(boundaries[stride - 1 :: 2 * stride], level_type)
            for stride in strides
        )
        position = when(is_hot, struct(*sort_columns))
        block_count = len(quantiles) + 2
        return cls(
            keys, tuple(order), is_hot, position, levels, len(boundaries), block_count
        )

    def _assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``block`` column by traversing the search tree, one projection per level."""
        block, position = col(BLOCK), col(_POSITION)
        search_df = rows.withColumns({BLOCK: lit(0), _POSITION: self.position})
        for level in self.levels:
            branch = when(get(level, block) <= position, 1).otherwise(0)
            search_df = search_df.withColumn(BLOCK, 2 * block + branch)
        if self.keys:
            first_hash_block = self.cut_count + 1
            hash_block = first_hash_block + pmod(
                F.hash(*self.keys), self.block_count - first_hash_block
            )
            block = when(position.isNull(), hash_block).otherwise(block)
        return search_df.select(*rows.columns, evaluate_once(block).alias(BLOCK))

    def _one_task_each(self, assigned_df: DataFrame) -> DataFrame:
        return assigned_df.repartitionById(self.block_count, BLOCK)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Add the ``block`` column and repartition into one partition per block."""
        return self._one_task_each(self._assign(rows))

    def gather_with_lead_in(
        self, rows: DataFrame, depth: int, sparse: Sequence[str]
    ) -> DataFrame:
        """Repartition like :meth:`gather`, adding overlap rows copied from preceding blocks.

        Overlap rows are flagged ``lead_in``. They cover the key's last ``depth`` rows before the
        block, and its last ``depth`` non-null values of each ``sparse`` column.
        """
        assigned_df = self._assign(rows)
        combined_df = assigned_df.withColumn(LEAD_IN, lit(False))
        if self.cut_count:
            overlap_df = self._pass_on(
                self._tails(assigned_df, depth, sparse), depth, sparse
            )
            combined_df = combined_df.unionByName(
                overlap_df.withColumn(LEAD_IN, lit(True))
            )
        return self._one_task_each(combined_df)

    def _tails(
        self, assigned_df: DataFrame, depth: int, sparse: Sequence[str]
    ) -> DataFrame:
        """Return the last rows, and those with the last non-null values, per hot key and block."""
        reverse_window = _cumulative_window(
            Window.partitionBy(*self.keys, BLOCK).orderBy(*map(desc, self.order))
        )
        # The block ID is never null, so its count is the row count.
        count_columns = (BLOCK, *sparse)
        is_tail = any_of(
            isnotnull(name) & (count(name).over(reverse_window) <= depth)
            for name in count_columns
        )
        hot_df = self._one_task_each(assigned_df.where(self.is_hot))
        return hot_df.withColumn("is_tail", is_tail).where("is_tail").drop("is_tail")

    def _pass_on(
        self, tails_df: DataFrame, depth: int, sparse: Sequence[str]
    ) -> DataFrame:
        """Replicate each tail row to later blocks until ``depth`` newer values supersede it."""
        key_window = Window.partitionBy(*self.keys)
        block = col(BLOCK)
        ordered_window = key_window.orderBy(*self.order)
        last_block = F.max(BLOCK).over(key_window)

        def get_last_target_block(name: str) -> Column:
            superseding_block = expr(
                f"lead(nvl2(`{name}`, {BLOCK}, NULL), {depth}) IGNORE NULLS"
            )
            return when(
                isnotnull(name),
                coalesce(superseding_block.over(ordered_window), last_block),
            )

        return (
            tails_df.withColumn(
                "reach", greatest(block, *map(get_last_target_block, (BLOCK, *sparse)))
            )
            .where(col("reach") > block)
            .withColumn(BLOCK, explode(sequence(block + 1, "reach")))
            .drop("reach")
        )

    def look_back(
        self, rows: DataFrame, *steps: Mapping[str, Column], sparse: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``block`` and per-key lag columns defined with :func:`previous_non_null`.

        Each step may reference the previous step's columns, extending the lookback by one row.
        ``sparse`` names the input columns whose nulls are skipped.
        """
        combined_df = self.gather_with_lead_in(rows, len(steps), sparse)
        preceding_window = _before(
            Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)
        )
        for step in steps:
            combined_df = combined_df.withColumns(
                {name: value.over(preceding_window) for name, value in step.items()}
            )
        return combined_df.where(~col(LEAD_IN)).drop(LEAD_IN)

    def running_totals(
        self, rows: DataFrame, totals: Mapping[str, Column]
    ) -> DataFrame:
        """Add a per-key cumulative sum, including the current row, for each of ``totals``."""
        combined_df = _with_carry_rows(self._assign(rows), totals, self.keys, F.sum)
        return _accumulate(
            self._one_task_each(combined_df), totals, self.keys, self.order, F.sum
        )


def _with_carry_rows(
    assigned_df: DataFrame,
    totals: Mapping[str, Column],
    keys: Sequence[str],
    agg_func: Aggregate,
) -> DataFrame:
    """Add a ``lead_in`` row to each block that carries forward the totals of preceding blocks.

    Rows are pre-aggregated, so the per-key window processes only one row per block.
    """
    values_df = assigned_df.withColumns({LEAD_IN: lit(False), **totals})
    preceding_window = _before(Window.partitionBy(*keys).orderBy(BLOCK))
    carry_df = (
        values_df.groupBy(*keys, BLOCK)
        .agg(*(agg_func(name).alias(name) for name in totals))
        .withColumns({name: agg_func(name).over(preceding_window) for name in totals})
        .withColumn(LEAD_IN, count("*").over(preceding_window) > 0)
        .where(LEAD_IN)
    )
    return values_df.unionByName(carry_df, allowMissingColumns=True)


def _accumulate(
    combined_df: DataFrame,
    totals: Iterable[str],
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Aggregate,
) -> DataFrame:
    running_window = _cumulative_window(
        Window.partitionBy(*keys, BLOCK).orderBy(desc(LEAD_IN), *order)
    )
    totals_df = combined_df.withColumns(
        {name: agg_func(name).over(running_window) for name in totals}
    )
    return totals_df.where(~col(LEAD_IN)).drop(BLOCK, LEAD_IN)


def with_running_totals(
    rows: DataFrame,
    time: str,
    totals: Mapping[str, Column],
    agg_func: Aggregate = F.sum,
    period: Column | None = None,
) -> DataFrame:
    """Add running totals to a table with one row per tick, minute or month.

    Each block is one ``period`` (a day by default), so the time granularity bounds its size.
    ``agg_func`` may be any aggregate that can be reapplied to its own partial results.
    """
    period = interval_index(time, ONE_DAY) if period is None else period
    assigned_df = materialize(rows).withColumn(BLOCK, period)
    return _accumulate(
        _with_carry_rows(assigned_df, totals, (), agg_func),
        totals,
        (),
        [time],
        agg_func,
    )


def number_rows(
    materialized_df: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Sort a materialized table by ``order``, ascending, and add a 1-based row number."""
    sort_keys = {f"sort_key_{index}": key for index, key in enumerate(order)}
    keyed_df = materialized_df.withColumns(sort_keys)
    numbered_df = Blocks.of(keyed_df, None, list(sort_keys)).running_totals(
        keyed_df, {name: lit(1)}
    )
    return numbered_df.drop(*sort_keys).orderBy(name)


def run_number(
    keys: Sequence[str], order: Sequence[str], is_run_start: Column
) -> Column:
    """Return the running count of run starts per key and block; 0 continues an earlier block."""
    return count_if(is_run_start).over(
        _cumulative_window(Window.partitionBy(*keys, BLOCK).orderBy(*order))
    )


def merge_numbered_runs(
    numbered_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Aggregate]
) -> DataFrame:
    """Aggregate to one row per run, given ``block`` and a ``run`` column from :func:`run_number`.

    Runs are first aggregated within blocks and materialized. Only a key's first and last segment
    in a block can belong to a longer run, so only those are shuffled and sorted again. Each
    measure must support being reapplied to its own partial results.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    run = col(RUN)
    last_run = F.max(RUN).over(Window.partitionBy(*keys, BLOCK))
    segments_df = materialize(
        numbered_df.groupBy(*keys, BLOCK, RUN)
        .agg(*agg_exprs)
        .withColumn("is_whole", (run > 0) & (run < last_run))
    )
    cross_block_window = _cumulative_window(
        Window.partitionBy(*keys).orderBy(BLOCK, RUN)
    )
    merged_df = (
        segments_df.where("NOT is_whole")
        .withColumn(RUN, count_if(run > 0).over(cross_block_window))
        .groupBy(*keys, RUN)
        .agg(*agg_exprs)
    )
    return (
        segments_df.where("is_whole")
        .select(*keys, *measures)
        .unionByName(merged_df.drop(RUN))
    )


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_run_start: Column,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Aggregate each key's rows to one row per run, starting a run where ``is_run_start`` is true.

    Requires the ``block`` column added by :meth:`Blocks.look_back`. See
    :func:`merge_numbered_runs` for the requirements on ``measures``.
    """
    return merge_numbered_runs(
        rows.withColumn(RUN, run_number(keys, order, is_run_start)), keys, measures
    )
