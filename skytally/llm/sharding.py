"""Partition documents into size-balanced shards with a k-d tree, colocating rows with similar metadata.

Each tree level takes a few aggregations over a narrow table, regardless of its node count. Medians are found by
iteratively refining weighted histograms, so a node's rows never have to be sorted or collected.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, NumericType

from skytally.functions.evaluation import evaluate_once
from skytally.functions.literals import array_literal
from skytally.operators.joins import lookup_join
from skytally.operators.ordering import with_row_index
from skytally.sources.workspace import materialize, scratch_tables

TARGET_BYTES = 2**30
MAX_SHARDS = 2**17

# A sort key packs the quantized dimension, a text hash and, for duplicates that overflow a shard, an id hash.
_LEVEL_BITS, _TEXT_BITS, _COPY_BITS = 16, 26, 20
_TIE_BITS = _TEXT_BITS + _COPY_BITS
# Accept a split point once it is within this fraction of a shard from the median.
_TOLERANCE = 0.001
# A text or duplicate group that would cause a larger imbalance goes to the right child; other rows fill the left.
_LARGE_IMBALANCE = 0.02
_MAX_SET_ASIDE = 4
_HISTOGRAM_CELLS = 2**18


@dataclass
class _Node:
    """A k-d tree node to be divided into ``n_shards`` shards, with the state of its split point search.

    The median lies in the key range ``low`` to ``high``, of which ``missing`` bytes belong to the left child. Keys
    from ``cut`` to ``last`` and those in ``set_aside`` go to the right child, which has ``room`` bytes of capacity.
    """

    n_shards: int
    dimension: int = 0
    low: int = 0
    high: int = -1
    last: int = -1
    missing: float = 0.0
    room: float = 0.0
    cut: int = 2**62
    set_aside: list[int] = field(default_factory=list)

    def zoom_in(self, bins: list[tuple[int, int, int]], shard_bytes: float) -> None:
        """Narrow the search to the (min key, max key, bytes) bin holding the median, or split at its nearer edge."""
        for low, high, size in sorted(bins):
            if self.missing <= size:
                break
            self.missing -= size
        imbalance = min(self.missing, size - self.missing) / shard_bytes
        if low < high and imbalance > _TOLERANCE:
            self.low, self.high = low, high
        elif (
            imbalance > _LARGE_IMBALANCE
            and size <= self.room
            and len(self.set_aside) < _MAX_SET_ASIDE
        ):
            self.set_aside.append(low)
            self.low, self.high, self.room = low + 1, self.last, self.room - size
        else:
            self.cut, self.high = low if 2 * self.missing <= size else high + 1, -1


def _lookup_by_node(values: Iterable, element_type: DataType | None = None) -> Column:
    return array_literal(list(values), element_type or LongType())[
        F.col("node").cast("int")
    ]


def _split_key(nodes: list[_Node]) -> Column:
    level = F.col("levels")[
        _lookup_by_node([node.dimension for node in nodes]).cast("int")
    ]
    return F.shiftleft(level, _TIE_BITS) + F.col("tie")


def _quantize_dimension(docs: DataFrame, dimension: str) -> Column:
    """Quantize numbers on a signed log scale and hash-bucket other types. Null and NaN map to level 0."""
    value, n_levels = docs[dimension], 2**_LEVEL_BITS
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        number = F.nanvl(value.cast("double"), F.lit(None))
        level = n_levels // 2 + F.signum(number) * F.least(
            512 * F.log2(1 + F.abs(number)), F.lit(n_levels // 2 - 1)
        )
    else:
        level = F.when(value.isNotNull(), 1 + F.pmod(F.xxhash64(value), n_levels - 1))
    return F.coalesce(level.cast("long"), F.lit(0))


def _colocate_duplicates(
    df: DataFrame, n_dimensions: int, shard_bytes: float, store: Callable
) -> DataFrame:
    """Give duplicate texts the same coordinates (their minimum level per dimension) and add a tie-breaker per row."""
    min_levels = F.array(
        *(F.min(F.col("levels")[dimension]) for dimension in range(n_dimensions))
    )
    is_large = F.sum("size") > shard_bytes
    groups = df.groupBy("digest").agg(
        min_levels.alias("lowest"), is_large.alias("is_large"), F.count("*").alias("n")
    )
    salt_expr = f"if(is_large, pmod(xxhash64(doc_id), {2**_COPY_BITS}), 0)"
    return lookup_join(df, store(groups.filter("n > 1")), ["digest"], "n").selectExpr(
        "row",
        "doc_id",
        "size",
        "coalesce(lowest, levels) AS levels",
        f"shiftleft(pmod(digest, {2**_TEXT_BITS}), {_COPY_BITS}) + {salt_expr} AS tie",
        "0L AS node",
    )


def _collect_node_stats(points: DataFrame, n_dimensions: int) -> list:
    """Collect the id, total bytes, and per-dimension minimum and maximum levels of each non-empty node."""
    bounds = (
        F.array(*(agg_fn(F.col("levels")[dim]) for dim in range(n_dimensions)))
        for agg_fn in (F.min, F.max)
    )
    return points.groupBy("node").agg(F.sum("size"), *bounds).collect()


def _find_split_points(
    points: DataFrame, nodes: list[_Node], shard_bytes: float
) -> None:
    """Find the weighted medians of all nodes at once. Each pass divides a search range by the number of bins."""
    n_bins = min(4096, max(4, _HISTOGRAM_CELLS // len(nodes)))
    keyed = points.select("node", "size", _split_key(nodes).alias("key"))
    while any(node.low <= node.high for node in nodes):
        low = _lookup_by_node([node.low for node in nodes])
        high = _lookup_by_node([node.high for node in nodes])
        in_range = keyed.withColumns({"low": low, "high": high}).filter(
            "key BETWEEN low AND high"
        )
        binned = in_range.groupBy(
            "node", F.expr(f"(key - low) div ((high - low) div {n_bins} + 1)")
        )
        histograms = defaultdict(list)
        for node_id, _, *bin_stats in binned.agg(
            F.min("key"), F.max("key"), F.sum("size")
        ).collect():
            histograms[node_id].append(bin_stats)
        for node_id, bins in histograms.items():
            nodes[node_id].zoom_in(bins, shard_bytes)


def _build_tree(
    points: DataFrame, n_dimensions: int, n_shards: int, shard_bytes: float
) -> DataFrame:
    """Split level by level until every node is one shard. Nodes with an odd shard count are split proportionally."""
    nodes, root_widths = [_Node(n_shards)], None
    while len(nodes) < n_shards:
        for node_id, size, lows, highs in _collect_node_stats(points, n_dimensions):
            node, widths = nodes[node_id], [
                high - low for low, high in zip(lows, highs, strict=True)
            ]
            root_widths = root_widths or widths
            if node.n_shards > 1:
                node.dimension = max(
                    range(n_dimensions),
                    key=lambda dim: widths[dim] / max(1, root_widths[dim]),
                )
                node.low, node.high = (
                    lows[node.dimension] << _TIE_BITS,
                    (highs[node.dimension] + 1 << _TIE_BITS) - 1,
                )
                node.missing = size * (node.n_shards // 2) / node.n_shards
                node.last, node.room = node.high, size - node.missing
        _find_split_points(points, nodes, shard_bytes)

        child_shard_counts = [
            [n for n in (node.n_shards // 2, math.ceil(node.n_shards / 2)) if n]
            for node in nodes
        ]
        key = _split_key(nodes)
        set_aside = _lookup_by_node(
            (node.set_aside for node in nodes), ArrayType(LongType())
        )
        goes_right = (
            key >= _lookup_by_node(node.cut for node in nodes)
        ) | F.array_contains(set_aside, key)
        child_id = _lookup_by_node(
            accumulate(map(len, child_shard_counts), initial=0)
        ) + goes_right.cast("long")
        points = points.select(
            *points.drop("node").columns, evaluate_once([child_id.alias("node")])
        )
        nodes = [_Node(n) for shard_counts in child_shard_counts for n in shard_counts]
    return points


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
    carry: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return each row's narrow ``carry`` columns, ``size``, ``shard`` and ``slot`` (consecutive index in the shard).

    A row's size is the UTF-8 byte length of its text plus one. Each node is split at the size-weighted median of its
    widest dimension, relative to the whole table, until it reaches ``target_bytes``. If given, ``n_shards`` sets that
    target to the total size divided by ``n_shards``. Duplicate texts share a shard unless together they exceed one.

    A null or empty text has size 1. Texts are never split, so an oversized text overflows its shard, and small inputs
    may leave shards empty. Null metadata is treated as a distinct value, and metadata ties are broken by a hash of
    the text. Duplicate rows and rows with a null id each get a slot. Empty input returns no rows. Result columns
    replace ``carry`` columns of the same name.
    """
    projected = docs.select(
        F.struct(*carry).alias("row"),
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.xxhash64("text").alias("digest"),
        F.array(
            *(_quantize_dimension(docs, dimension) for dimension in dimensions)
        ).alias("levels"),
    )
    with scratch_tables(docs.sparkSession) as store:
        staged = store(projected)
        total_bytes = staged.agg(F.sum("size")).first()[0] or 0
        n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))
        if n_shards > MAX_SHARDS:
            raise ValueError(
                f"{n_shards} shards are more than the {MAX_SHARDS} supported; raise target_bytes"
            )
        points = store(
            _colocate_duplicates(staged, len(dimensions), total_bytes / n_shards, store)
        )
        leaves = _build_tree(points, len(dimensions), n_shards, total_bytes / n_shards)
        assigned = materialize(leaves.drop("levels"))

    row_counts = dict(assigned.groupBy("node").count().collect())
    shard_offset = _lookup_by_node(
        accumulate((row_counts.get(shard, 0) for shard in range(n_shards)), initial=0)
    )
    row = (
        F.col("row")
        .withField("size", F.col("size"))
        .withField("shard", F.col("node").cast("int"))
        .withField("slot", F.col("place") - shard_offset)
    )
    return (
        with_row_index(assigned, ["node", "tie", "doc_id"], "place")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
) -> None:
    """Write one Parquet file per ``shard=N`` partition, sorted by slot. ``path`` must not already exist."""
    key = F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest")
    ).alias("key")
    assignments = assign_shards(docs, dimensions, target_bytes, carry=[key])
    assignments = assignments.groupBy("key").agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    assigned = (
        docs.drop("shard")
        .select(key, F.struct("*").alias("row"))
        .join(assignments.hint("shuffle_hash"), "key")
    )
    sorted_docs = assigned.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_docs.select("shard", "row.*").write.partitionBy("shard").parquet(path)
