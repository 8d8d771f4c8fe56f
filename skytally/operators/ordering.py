"""Global row numbers and lag values without a single-partition window.

Rows are range-partitioned into blocks of roughly equal size. A window within each block does the row-level work, and
a summary with one row per block carries counts and last values across block boundaries. Rows are shuffled once.

The input is read several times, so it must be deterministic and should be cheap to read: materialize
anything that involves parsing or a shuffle first.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from skytally.functions.evaluation import evaluate_once
from skytally.functions.literals import LOSSLESS_JSON_OPTIONS, array_literal
from skytally.sources.workspace import materialize

BLOCK_COLUMN = "_block"

MAX_BLOCKS = 2**15
_TARGET_BLOCK_ROWS = 1_000_000
_MIN_BLOCK_ROWS = 1_000
_SAMPLES_PER_BLOCK = 16
_MIN_SAMPLES = 2048


@dataclass(frozen=True)
class Cuts:
    """Ascending boundary keys for range partitioning. They affect only block balance, never the result."""

    keys: list[dict]
    key_type: StructType
    n_rows: int

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        order_cols: Sequence[str],
        block_rows: int = _TARGET_BLOCK_ROWS,
    ) -> "Cuts":
        """Sample boundaries for a power-of-two block count that keeps blocks small and gives each core a few."""
        keys = df.select(*order_cols)
        n_rows = keys.count()
        min_blocks = min(
            2 * df.sparkSession.sparkContext.defaultParallelism,
            n_rows // _MIN_BLOCK_ROWS,
        )
        n_blocks = min(
            MAX_BLOCKS,
            2 ** math.ceil(math.log2(max(1, min_blocks, n_rows / block_rows))),
        )
        if n_blocks == 1:
            return cls([], keys.schema, n_rows)
        # The sample size scales with the block count, not the row count.
        sample = keys.sample(
            fraction=min(
                1.0, max(_MIN_SAMPLES, n_blocks * _SAMPLES_PER_BLOCK) / n_rows
            ),
            seed=0,
        )
        sorted_keys = sample.agg(
            F.sort_array(F.collect_list(F.struct(*order_cols))).alias("keys")
        )
        bounds = F.expr(
            f"transform(sequence(1, {n_blocks - 1}), i -> get(keys, int(i / {n_blocks} * size(keys))))"
        )
        return cls(
            json.loads(
                sorted_keys.select(F.to_json(bounds, LOSSLESS_JSON_OPTIONS)).first()[0]
            ),
            keys.schema,
            n_rows,
        )

    @property
    def n_blocks(self) -> int:
        return len(self.keys) + 1

    @property
    def has_crowded_key(self) -> bool:
        """Whether a boundary repeats, indicating a hot key with more rows than a block should hold."""
        return any(left == right for left, right in pairwise(self.keys))

    def shortened(self) -> "Cuts":
        """Trim boundaries to the shortest column prefix that keeps them distinct, so block lookups read less."""
        for prefix_length in range(1, len(self.key_type)):
            key_type = self.key_type[:prefix_length]
            cuts = Cuts(
                [{name: key.get(name) for name in key_type.names} for key in self.keys],
                key_type,
                self.n_rows,
            )
            if not cuts.has_crowded_key:
                return cuts
        return self

    def with_blocks(self, df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
        """Add a block ID column for each entry in ``keys``, which maps output names to sort key structs.

        The binary search is unrolled into one projection per step so that it runs as generated code.
        """
        search_df = df.withColumns(
            {f"_key_{name}": key for name, key in keys.items()}
            | dict.fromkeys(keys, F.lit(0))
        )
        step_exprs = {
            name: F.expr(f"2 * {name} + if(_key_{name} >= _cuts[{name}], 1, 0)")
            for name in keys
        }
        for stride in (
            self.n_blocks >> step for step in range(1, self.n_blocks.bit_length())
        ):
            bounds = array_literal(self.keys[stride - 1 :: 2 * stride], self.key_type)
            search_df = search_df.withColumn("_cuts", bounds).withColumns(step_exprs)
        # Each step references the previous one twice, so a predicate pushed through all steps would grow exponentially.
        return search_df.select(
            *df.columns, evaluate_once([F.col(name) for name in keys])
        )


def assign_range_blocks(
    df: DataFrame, order_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a block ID that is non-decreasing in sort order, and return the DataFrame and the block count.

    Hot sort keys are split across blocks by using a generated row ID as a tie-breaker.
    """
    cuts = Cuts.sample(df, order_cols)
    if cuts.has_crowded_key:
        # Materialize the generated IDs so that every later pass assigns a row to the same block.
        df = materialize(df.withColumn("_origin", F.monotonically_increasing_id()))
        cuts = Cuts.sample(df, [*order_cols, "_origin"])
    cuts = cuts.shortened()
    return (
        cuts.with_blocks(df, {BLOCK_COLUMN: F.struct(*cuts.key_type.names)}).drop(
            "_origin"
        ),
        cuts.n_blocks,
    )


def _aggregate_per_block(blocks: DataFrame, n_blocks: int, agg_expr: Column) -> list:
    """Collect one aggregate for each block except the last, with ``None`` for empty blocks."""
    aggregates = (
        dict(blocks.groupBy(BLOCK_COLUMN).agg(agg_expr).collect())
        if n_blocks > 1
        else {}
    )
    return [aggregates.get(block) for block in range(n_blocks - 1)]


def with_row_index(
    df: DataFrame, order_cols: Sequence[str], out: str = "row_index"
) -> DataFrame:
    """Add a global row index, 0 to n-1, in ascending order with nulls first."""
    blocks, n_blocks = assign_range_blocks(df, order_cols)
    block_sizes = (
        size or 0 for size in _aggregate_per_block(blocks, n_blocks, F.count("*"))
    )
    offset = array_literal(list(accumulate(block_sizes, initial=0)), LongType())[
        F.col(BLOCK_COLUMN)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(BLOCK_COLUMN).orderBy(*order_cols)
    )
    return (
        blocks.repartitionById(n_blocks, BLOCK_COLUMN)
        .withColumn(out, offset + row_number - 1)
        .drop(BLOCK_COLUMN)
    )


def with_previous(
    df: DataFrame,
    order_cols: Sequence[str],
    tie_break_cols: Sequence[str] = (),
    out: str = "previous",
) -> DataFrame:
    """Add a struct with the previous row's ``order_cols``; it is null for the first row."""
    blocks, n_blocks = assign_range_blocks(df, [*order_cols, *tie_break_cols])
    key = F.struct(*order_cols)
    # max() over a struct requires a sort in every task; max() over a plain column does not.
    last_key = (
        F.max(key)
        if len(order_cols) > 1
        else F.struct(F.max(order_cols[0]).alias(order_cols[0]))
    )
    last_keys = _aggregate_per_block(
        blocks, n_blocks, F.to_json(last_key, LOSSLESS_JSON_OPTIONS)
    )
    forward_filled = accumulate(
        last_keys, lambda acc, key_json: key_json or acc, initial="null"
    )
    preceding_keys = array_literal(
        [json.loads(key_json) for key_json in forward_filled],
        df.select(*order_cols).schema,
    )
    lag_in_block = F.lag(key).over(
        Window.partitionBy(BLOCK_COLUMN).orderBy(*order_cols, *tie_break_cols)
    )
    previous = F.coalesce(lag_in_block, preceding_keys[F.col(BLOCK_COLUMN)])
    return (
        blocks.repartitionById(n_blocks, BLOCK_COLUMN)
        .withColumn(out, previous)
        .drop(BLOCK_COLUMN)
    )


def sort_by_time(
    df: DataFrame, ts_col: str = "ts", tie_break_cols: Sequence[str] | None = None
) -> DataFrame:
    """Sort by timestamp, then by ``tie_break_cols``, which defaults to all other columns.

    The source partition ID is the final sort key, so even heavily duplicated rows are spread across tasks.
    """
    if tie_break_cols is None:
        tie_break_cols = [name for name in df.columns if name != ts_col]
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(ts_col, *tie_break_cols, "_origin")
        .drop("_origin")
    )
