"""Suffix array and longest common prefix (LCP) array construction on DataFrames, using prefix doubling.

The input has one row per ``symbol`` of a ``document``, at a unique ``position``. A symbol is a struct of uniformly
distributed longs, the first named ``high``. A gap in the positions ends a sequence. So does a symbol that occurs only
once, since no repeated substring can contain it; this filters out most of a corpus before any sorting.

The data can be heavily skewed towards one symbol or run, so window partitions over n ranks are limited to about
sqrt(n) rows. Larger groups are pre-aggregated, ranked block by block, and joined back with ``lookup_join``.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.joins import lookup_join

Store = Callable[[DataFrame], DataFrame]

_SMALLEST_BLOCK = 1000


def _block_width(n_ranks: int) -> int:
    return max(_SMALLEST_BLOCK, math.isqrt(n_ranks))


def _count_after(
    counts: DataFrame, keys: list[str], block: Column, order_col: str
) -> DataFrame:
    """Add ``after``, the total ``size`` of the rows with the same ``keys`` that sort later by ``order_col``."""
    counts = counts.withColumn("block", block)
    cumulative = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_block = F.sum("size").over(
        cumulative.partitionBy(*keys, "block").orderBy(F.desc(order_col))
    ) - F.col("size")
    in_later_blocks = F.sum("total").over(
        cumulative.partitionBy(*keys).orderBy(F.desc("block"))
    ) - F.col("total")
    block_totals = counts.groupBy(*keys, "block").agg(F.sum("size").alias("total"))
    return (
        counts.withColumn("in_block", in_block)
        .join(
            block_totals.select(*keys, "block", in_later_blocks.alias("beyond")),
            [*keys, "block"],
        )
        .selectExpr(
            *keys, order_col, "size", "size AS weight", "in_block + beyond AS after"
        )
    )


def _rank_by_first_symbol(
    symbols: DataFrame, n_symbols: int, store: Store
) -> DataFrame:
    """Bucket suffixes by first symbol, returning each one's ``last`` position and bucket range [``rank``, ``end``)."""
    block = F.shiftright("symbol.high", 64 - _block_width(n_symbols).bit_length())
    repeated = (
        symbols.groupBy("symbol").agg(F.count("*").alias("size")).filter("size > 1")
    )
    counts = store(_count_after(repeated, [], block, "symbol"))
    matched = lookup_join(
        symbols.select("position", "symbol", "document"), counts, ["symbol"], "weight"
    ).filter("size > 1")

    desc_window = Window.partitionBy("document").orderBy(F.desc("position"))
    is_last = ~F.lag("position").over(desc_window).eqNullSafe(F.col("position") + 1)
    return (
        matched.withColumn("last", F.when(is_last, F.col("position")))
        .withColumns(
            {"last": F.min("last").over(desc_window), "end": n_symbols - F.col("after")}
        )
        .selectExpr("position", "last", "end - size AS rank", "end", "0 AS parted_at")
    )


def _with_next_rank(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Add ``following``, the rank ``prefix_len`` symbols ahead, and mark fully ranked sequences as ``settled``.

    ``following`` is null if the suffix ends before that position or is alone in its bucket.
    """
    window = Window.partitionBy("last")
    next_rank = F.when(
        F.expr("end - rank > 1"),
        F.lead("rank", prefix_len).over(window.orderBy("position")),
    )
    return suffixes.withColumn("following", next_rank).withColumn(
        "settled", F.count("following").over(window) == 0
    )


def _count_in_single_window(tied: DataFrame) -> DataFrame:
    """Within each rank, count the suffixes with an equal (``size``) and a greater (``after``) ``following`` rank."""
    desc_window = Window.partitionBy("rank").orderBy(F.desc("following"))
    n_after = F.rank().over(desc_window) - 1
    return tied.withColumns(
        {"size": F.count("*").over(desc_window) - n_after, "after": n_after}
    )


def _count_in_blocks(tied: DataFrame, block_width: int) -> DataFrame:
    """Add ``size`` and ``after`` for skewed ranks that have too many suffixes for one window partition."""
    pairs = tied.groupBy("rank", "following").agg(F.count("*").alias("size"))
    counts = _count_after(
        pairs, ["rank"], F.expr(f"following div {block_width}"), "following"
    )
    return lookup_join(tied, counts, ["rank", "following"], "weight")


def _double_prefix_length(
    suffixes: DataFrame, prefix_len: int, block_width: int, max_bucket_size: int
) -> DataFrame:
    """Refine ranks based on the first ``prefix_len`` symbols into ranks based on twice as many.

    Suffixes that continue are ranked from the end of their bucket, so those that have ended keep their rank.
    """
    tied = suffixes.filter("following IS NOT NULL")
    is_skewed = F.expr(f"end - rank > {block_width}")
    counted = _count_in_single_window(tied.filter(~is_skewed))
    if max_bucket_size > block_width:
        counted = counted.unionByName(
            _count_in_blocks(tied.filter(is_skewed), block_width)
        )
    refined = counted.selectExpr(
        "position",
        "last",
        "end - after - size AS rank",
        "end - after AS end",
        f"if(end - after - size > rank, {prefix_len}, parted_at) AS parted_at",
    )
    return refined.unionByName(
        suffixes.filter("following IS NULL").select(refined.columns)
    )


def suffix_array(symbols: DataFrame, store: Store) -> DataFrame:
    """Return the ``position``, ``length`` and ``rank`` of every suffix that begins with a repeated symbol.

    A rank is an index into the sorted array; equal suffixes share their lowest index. ``parted_at`` is the prefix
    length at the start of the pass that distinguished a suffix from its predecessor. Fully ranked sequences are
    excluded from later passes, and the number of passes is logarithmic in the length of the longest repeat.
    """
    n_symbols = symbols.count()
    suffixes = _rank_by_first_symbol(symbols, n_symbols, store)
    prefix_len = 1
    resolved = []
    while True:
        paired = store(_with_next_rank(suffixes, prefix_len))
        resolved.append(paired.filter("settled"))
        max_bucket_size = (
            paired.filter("following IS NOT NULL")
            .selectExpr("max(end - rank)")
            .first()[0]
        )
        if max_bucket_size is None:
            ranked = reduce(DataFrame.unionByName, resolved)
            return ranked.selectExpr(
                "position", "last - position + 1 AS length", "rank", "parted_at"
            )
        suffixes = _double_prefix_length(
            paired.filter("NOT settled"),
            prefix_len,
            _block_width(n_symbols),
            max_bucket_size,
        )
        prefix_len = 2 * prefix_len


def build_lcp_array(symbols: DataFrame, suffixes: DataFrame, store: Store) -> DataFrame:
    """Return each distinct suffix's ``rank``, ``length``, ``earliest`` position and ``lcp`` with its predecessor.

    Adjacent suffixes with ``parted_at`` = s have an LCP in [s, 2s). If they are still adjacent after advancing one
    symbol, both pairs have the same mismatch position, so only the last pair in such a chain is compared.
    """
    distinct = store(
        suffixes.groupBy("rank", "length", "parted_at").agg(
            F.count("*").alias("size"), F.min("position").alias("earliest")
        )
    )
    predecessors = distinct.selectExpr("rank + size AS rank", "earliest AS partner")
    pairs = distinct.filter("parted_at > 0").join(predecessors, "rank")
    pairs = pairs.selectExpr(
        "earliest",
        "parted_at",
        "earliest + length AS sequence",
        "partner - earliest AS shift",
    )
    desc_window = Window.partitionBy("sequence", "shift").orderBy(F.desc("earliest"))
    is_chain_end = (
        ~F.lag("earliest").over(desc_window).eqNullSafe(F.col("earliest") + 1)
    )
    chained = store(
        pairs.withColumn("chain", F.when(is_chain_end, F.col("earliest"))).withColumn(
            "chain", F.min("chain").over(desc_window)
        )
    )

    probes = chained.filter("chain = earliest").selectExpr(
        "chain",
        "shift",
        "explode(sequence(earliest + parted_at, earliest + 2 * parted_at - 1)) AS position",
    )
    mismatches = (
        probes.join(symbols.select("position", "symbol"), "position", "left")
        .withColumn("opposite", F.expr("position + shift"))
        .join(
            symbols.selectExpr("position AS opposite", "symbol AS opposite_symbol"),
            "opposite",
            "left",
        )
        .filter("(symbol = opposite_symbol) IS NOT TRUE")
        .groupBy("chain")
        .agg(F.min("position").alias("mismatch"))
    )
    lcps = chained.join(mismatches, "chain").selectExpr(
        "earliest", "mismatch - earliest AS lcp"
    )
    return distinct.join(lcps, "earliest", "left").selectExpr(
        "rank", "length", "earliest", "coalesce(lcp, 0) AS lcp"
    )


def find_lcp_intervals(
    lcps: DataFrame, depths: Sequence[int], store: Store
) -> DataFrame:
    """Return each maximal ``interval`` of suffixes sharing a ``depth``-symbol prefix, and its ``earliest`` position."""
    lcps = store(lcps)
    members = lcps.withColumn("depth", F.explode(F.lit(list(depths)))).filter(
        "depth <= length"
    )
    blocks = members.withColumn(
        "block", F.expr(f"rank div {_block_width(lcps.count())}")
    )
    interval_start = F.expr("if(lcp < depth, rank, null)")
    earlier_blocks = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_starts = (
        blocks.groupBy("depth", "block")
        .agg(F.max(interval_start).alias("opening"))
        .select(
            "depth", "block", F.max("opening").over(earlier_blocks).alias("carried")
        )
    )
    return (
        blocks.withColumn(
            "opened",
            F.max(interval_start).over(
                Window.partitionBy("depth", "block").orderBy("rank")
            ),
        )
        .join(previous_starts, ["depth", "block"])
        .groupBy("depth", F.coalesce("opened", "carried").alias("interval"))
        .agg(F.min("earliest").alias("earliest"))
    )
