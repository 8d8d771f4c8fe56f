"""Time gaps between consecutive observations. All inputs must have a non-null ``ts``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.aggregates import total
from skytally.functions.times import SECONDS_PER_DAY, minutes_between, utc_date
from skytally.operators.medians import median_of_ranked, with_cumulative_counts
from skytally.operators.ordering import with_previous


def with_gaps(
    df: DataFrame, by: Sequence[str] = (), tie_break: Sequence[str] | None = None
) -> DataFrame:
    """Add ``gap_minutes`` since the previous row, globally or within each ``by`` group.

    The first row gets 0. Among rows with the same timestamp, the first by ``tie_break`` (all other columns by
    default) gets the gap and the rest get 0. Large groups are never shuffled to a single task.
    """
    order_by = [*by, "ts"]
    if tie_break is None:
        tie_break = [name for name in df.columns if name not in order_by]
    gap = minutes_between(F.col("_previous.ts"), F.col("ts"))
    for name in by:
        gap = F.when(F.col(name).eqNullSafe(F.col("_previous")[name]), gap)
    lagged = with_previous(df, order_by, tie_break, out="_previous")
    return lagged.withColumn("gap_minutes", F.coalesce(gap, F.lit(0.0))).drop(
        "_previous"
    )


def build_timeline(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and observed second, with ``ts``, ``n_rows`` and the last observed ``previous_ts``.

    Both window sizes are bounded by time: the first covers one week of seconds, the second two rows per week.
    """
    counts = df.groupBy(*by, F.unix_seconds("ts").alias("second")).agg(
        F.count("*").alias("n_rows")
    )
    week_window = Window.partitionBy(*by, "week").orderBy("second")
    within_week = counts.withColumn(
        "week", F.floor(F.col("second") / (7 * SECONDS_PER_DAY))
    ).withColumns(
        {
            "previous": F.lag("second").over(week_window),
            "next": F.lead("second").over(week_window),
        }
    )
    is_first_in_week = F.col("previous").isNull()
    week_starts = (
        within_week.filter(is_first_in_week | F.col("next").isNull())
        .withColumn(
            "earlier", F.lag("second").over(Window.partitionBy(*by).orderBy("second"))
        )
        .filter(is_first_in_week)
        .withColumn("previous", F.col("earlier"))
        .drop("earlier")
    )
    return (
        within_week.filter(~is_first_in_week)
        .unionByName(week_starts)
        .select(
            *by,
            F.timestamp_seconds("second").alias("ts"),
            "n_rows",
            F.timestamp_seconds("previous").alias("previous_ts"),
        )
    )


def find_longest_gaps(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's ``top_n`` longest gaps between observations, ranked. A gap belongs to the year it ends in."""
    gaps = (
        build_timeline(df)
        .filter(F.col("previous_ts").isNotNull())
        .select(
            F.year(utc_date(F.col("ts"))).alias("year"),
            F.col("previous_ts").alias("gap_start"),
            F.col("ts").alias("gap_end"),
            minutes_between(F.col("previous_ts"), F.col("ts")).alias("gap_minutes"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("gap_minutes"), "gap_start")
    )
    ranked = gaps.select(
        "year", rank.alias("gap_rank"), "gap_start", "gap_end", "gap_minutes"
    )
    return ranked.filter(F.col("gap_rank") <= top_n)


def summarise_gaps(df: DataFrame, by: str) -> DataFrame:
    """Return each group's row count, zero-gap count, and the exact mean, median and maximum of its n-1 gaps.

    A group's gaps sum to its time span, so a span of s seconds has at most sqrt(2s) distinct gap
    lengths: about 80,000 for a century, regardless of row count.
    """
    gap_secs = F.unix_seconds("ts") - F.unix_seconds("previous_ts")
    prior_gap = F.struct(
        F.coalesce(gap_secs, F.lit(0)).alias("value"),
        gap_secs.isNotNull().cast("long").alias("n"),
    )
    zero_gaps = F.struct(
        F.lit(0).cast("long").alias("value"), (F.col("n_rows") - 1).alias("n")
    )
    gap_histogram = (
        build_timeline(df, [by])
        .select(by, F.inline(F.array(prior_gap, zero_gaps)))
        .groupBy(by, "value")
        .agg(F.sum("n").alias("count"))
    )
    value, count = F.col("value"), F.col("count")
    return (
        with_cumulative_counts(gap_histogram, by)
        .groupBy(by)
        .agg(
            (F.sum(count) + 1).alias("n_points"),
            total("count", value == 0).alias("n_zero_gaps"),
            (F.try_divide(F.sum(value * count), F.sum(count)) / 60).alias("mean_gap"),
            (median_of_ranked() / 60).alias("median_gap"),
            (F.max(F.when(count > 0, value)) / 60).alias("max_gap"),
        )
    )


def count_label_transitions(labeled: DataFrame) -> DataFrame:
    """Return the count, share and mean gap of each ``label`` transition between consecutive rows in time order."""
    order_by = ["ts", "id", "label"]
    transitions = (
        with_previous(labeled.select(*order_by), order_by)
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.label").alias("from_label"),
            F.col("label").alias("to_label"),
        )
        .agg(
            F.count("*").alias("n_transitions"),
            F.avg(minutes_between(F.col("previous.ts"), F.col("ts"))).alias("mean_gap"),
        )
    )
    share = F.col("n_transitions") / F.sum("n_transitions").over(
        Window.partitionBy("from_label")
    )
    return transitions.select(
        "from_label", "to_label", "n_transitions", share.alias("share"), "mean_gap"
    )
