"""Exact Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign them thresholds of -1 or more that sum to ``distance - m + 1``. Two
fingerprints within ``distance`` then differ by at most the threshold in at least one partition. Thresholds are chosen
per fingerprint, to avoid probing the bit partitions that would produce many candidates.

A large cluster of near duplicates causes bucket skew in every bit partition. A first pass connects the cluster using
comparisons within bounded-size tiles, so its members no longer need to probe each other.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import slice_by_budget
from skytally.operators.components import connected_components, build_spanning_stars
from skytally.operators.joins import lookup_join

BITS = 64

# Histograms are exact within chunks of this many bits. Chunks of a wider partition are assumed to be independent.
_CHUNK_BITS = 13
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 500
# Skewed buckets are split into tiles of about this many index entries by this many probes.
_TILE_SIDE = 768
_ROWS_PER_BATCH = 100_000


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _project(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_into_chunks(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _CHUNK_BITS))


def _bit_flip_masks(width: int, threshold: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``threshold`` bits set."""
    subsets = (
        subset
        for n_bits in range(threshold + 1)
        for subset in combinations(range(width), n_bits)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets])


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but produce fewer false positives.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        budgets = ((distance + 1 + i) // n_partitions for i in range(n_partitions))
        n_probes = sum(
            math.comb(width, n_bits) for budget in budgets for n_bits in range(budget)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(2, distance + 1) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[np.ndarray]:
    """Greedily group bits into equal-width partitions, seeding each with the most correlated remaining pair.

    This concentrates the skew in a few partitions, which fingerprints in hot buckets can then skip entirely.
    """
    joint = cooccurrence / max(1, n_fingerprints)
    covariance = joint - np.outer(np.diag(joint), np.diag(joint))
    std_devs = np.sqrt(np.diag(covariance)) + 1e-12
    abs_corr = np.abs(covariance) / np.outer(std_devs, std_devs) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for slots in np.array_split(np.arange(BITS), n_partitions):
        members = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(members) < len(slots):
            members.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(members))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds for each fingerprint by dynamic programming over the partitions.

    ``costs[fingerprint, partition, threshold + 1]`` covers thresholds from -1 to the distance. Threshold t uses
    t + 1 units of budget, and a valid allocation uses exactly distance + 1 units.
    """
    n_rows, n_partitions, n_choices = costs.shape
    min_costs = np.full((n_rows, n_choices), np.inf)
    choices = np.zeros(costs.shape, int)
    min_costs[:, 0] = 0
    for partition in range(n_partitions):
        for budget in reversed(range(n_choices)):
            totals = costs[:, partition, : budget + 1] + min_costs[:, budget::-1]
            choices[:, partition, budget], min_costs[:, budget] = totals.argmin(
                axis=1
            ), totals.min(axis=1)
    allocated = np.zeros((n_rows, n_partitions), int)
    remaining = np.full(n_rows, n_choices - 1)
    for partition in reversed(range(n_partitions)):
        allocated[:, partition] = choices[np.arange(n_rows), partition, remaining]
        remaining -= allocated[:, partition]
    return allocated - 1


def _sum_bit_statistic(
    fingerprints: DataFrame, length: int, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``statistic`` to the bit matrix of each batch of fingerprints and sum the resulting count vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            total += statistic(to_bit_matrix(batch["fingerprint"].to_numpy())).astype(
                np.int64
            )
        yield pa.record_batch({"cell": np.flatnonzero(total), "n": total[total != 0]})

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        compute_partial_sums, "cell long, n long"
    )
    summed = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(length)
    total[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return total


def _fractions_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """For each chunk value, return the fraction of fingerprints at each Hamming distance from 0 to ``distance``."""
    values = np.arange(len(histogram))
    fractions = np.zeros((len(histogram), distance + 1), np.float32)
    fractions[:, 0] = histogram / max(1, histogram.sum())
    for bit in range(_CHUNK_BITS):
        fractions[:, 1:] += fractions[values ^ (1 << bit), :-1]
    return fractions


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and per-chunk selectivity tables for estimating candidate counts. The plan has a fixed size."""

    distance: int
    n_fingerprints: int
    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, distance: int, n_partitions: int | None = None
    ) -> "ProbePlan":
        """Build a plan by computing bit correlations, then chunk histograms, over all fingerprints."""
        n_fingerprints = fingerprints.count()
        n_partitions = n_partitions or choose_partition_count(n_fingerprints, distance)
        cooccurrence = _sum_bit_statistic(
            fingerprints,
            BITS * BITS,
            lambda bits: (bits.T.astype(float) @ bits).ravel(),
        )
        partitions = group_correlated_bits(
            cooccurrence.reshape(BITS, BITS), n_fingerprints, n_partitions
        )
        chunks = [
            chunk for partition in partitions for chunk in _split_into_chunks(partition)
        ]
        n_values = 2**_CHUNK_BITS

        def count_values(bits: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    np.bincount(_project(bits, chunk), minlength=n_values)
                    for chunk in chunks
                ]
            )

        histograms = iter(
            _sum_bit_statistic(
                fingerprints, len(chunks) * n_values, count_values
            ).reshape(-1, n_values)
        )
        fractions = [
            [
                _fractions_by_distance(next(histograms), distance)
                for _ in _split_into_chunks(bits)
            ]
            for bits in partitions
        ]
        return cls(distance, n_fingerprints, partitions, fractions)

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the candidate count plus probe cost for each fingerprint, partition and threshold."""
        n_distances = self.distance + 1
        costs = np.zeros((len(bits), len(self.partitions), n_distances + 1))
        for i, (partition, tables) in enumerate(
            zip(self.partitions, self.shares, strict=True)
        ):
            pmf = np.eye(1, n_distances)
            for chunk, table in zip(_split_into_chunks(partition), tables, strict=True):
                chunk_pmf = table[_project(bits, chunk)]
                pmf = np.stack(
                    [
                        (pmf[:, : d + 1] * chunk_pmf[:, d::-1]).sum(axis=1)
                        for d in range(n_distances)
                    ],
                    1,
                )
            n_probes = np.array(
                [math.comb(len(partition), d) for d in range(n_distances)], float
            )
            costs[:, i, 1:] = np.cumsum(
                self.n_fingerprints * pmf + _PROBE_COST * n_probes, axis=1
            )
        return costs

    def route(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit each row as one index entry per partition and one probe per bucket within its thresholds."""

        def build_batch(
            rows: np.ndarray, buckets: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            flags = pa.repeat(is_probe, len(rows))
            return (
                batch.take(rows)
                .append_column("bucket", pa.array(buckets))
                .append_column("is_probe", flags)
            )

        bits = to_bit_matrix(batch["fingerprint"].to_numpy())
        thresholds = allocate_thresholds(self.costs(bits))
        for i, partition in enumerate(self.partitions):
            buckets = _project(bits, partition) | i << 32
            yield build_batch(np.arange(len(bits)), buckets, False)
            for threshold in sorted(set(thresholds[:, i].tolist()) - {-1}):
                rows, masks = np.flatnonzero(
                    thresholds[:, i] == threshold
                ), _bit_flip_masks(len(partition), threshold)
                for span in slice_by_budget(
                    np.full(len(rows), len(masks)), _ROWS_PER_BATCH
                ):
                    yield build_batch(
                        np.repeat(rows[span], len(masks)),
                        (buckets[rows[span], None] ^ masks).ravel(),
                        True,
                    )


def _find_skewed_buckets(routed: DataFrame, side: int) -> DataFrame:
    """Return the buckets too large for one tile, with their ``smallest`` entry node and tile grid dimensions.

    Probes only match smaller node ids, so the smallest node's probes are excluded when sizing the grid.
    """
    per_node = routed.groupBy("bucket", "node").agg(
        F.count("*").alias("n"), F.count_if("is_probe").alias("n_probes")
    )
    entry_node = "if(n > n_probes, node, null)"
    bucket_stats = per_node.groupBy("bucket").agg(
        F.expr(f"min({entry_node}) AS smallest"),
        F.expr(f"int(ceil(sum(n - n_probes) / {side})) AS n_rows"),
        F.expr(
            f"int(ceil((sum(n_probes) - min_by(n_probes, {entry_node})) / {side})) AS n_columns"
        ),
        F.sum("n").alias("weight"),
    )
    return bucket_stats.filter(f"weight > {2 * side}")


def _salt_skewed_buckets(grids: DataFrame) -> DataFrame:
    """Salt skewed buckets into tiles, so each node is compared with only a subset of its bucket."""
    salt = F.expr("pmod(hash(fingerprint, bucket), greatest(n_rows, n_columns, 1))")
    return grids.filter("n_rows IS NULL OR n_rows > 0").withColumn("tile", salt)


def _replicate_across_tiles(grids: DataFrame) -> DataFrame:
    """Replicate rows of skewed buckets so each probe shares exactly one tile with each smaller entry node."""
    probe_tiles = "transform(sequence(0, n_rows - 1), i -> i * n_columns + pmod(hash(fingerprint), n_columns))"
    entry_tiles = "transform(sequence(0, n_columns - 1), j -> pmod(hash(fingerprint), n_rows) * n_columns + j)"
    candidates = grids.filter(
        "n_rows IS NULL OR if(is_probe, node > smallest, n_columns > 0)"
    )
    tiles = F.expr(f"if(is_probe, {probe_tiles}, {entry_tiles})")
    return candidates.fillna(1, ["n_rows", "n_columns"]).withColumn(
        "tile", F.explode(tiles)
    )


def _verify_candidates(
    tiles: pa.RecordBatch, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's edges within ``distance``, reduced to spanning stars if edges outnumber nodes."""

    def unpack_side(name: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ends = np.cumsum(tiles[name].value_lengths().to_numpy())
        columns = (
            np.split(column.to_numpy(), ends[:-1])
            for column in tiles[name].flatten().flatten()
        )
        return zip(*columns, strict=True)

    for (probes, probe_bits), (entries, entry_bits) in zip(
        unpack_side("probes"), unpack_side("entries"), strict=True
    ):
        is_match = (
            np.bitwise_count((probe_bits[:, None] ^ entry_bits).view(np.uint64))
            <= distance
        )
        rows, columns = np.nonzero(is_match & (probes[:, None] > entries))
        if len(rows) > len(probes) + len(entries):
            yield build_spanning_stars(probes[rows], entries[columns])
        elif len(rows):
            yield probes[rows], entries[columns]


def _links(tiled: DataFrame, distance: int) -> DataFrame:
    """Return edges from ``node`` to a smaller ``neighbour``, with the same connectivity as all within-tile matches."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if edges := list(_verify_candidates(batch, distance)):
                nodes, neighbours = build_spanning_stars(*np.concatenate(edges, axis=1))
                yield pa.record_batch({"node": nodes, "neighbour": neighbours})

    return (
        tiled.repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(
            F.expr(
                "collect_list(if(is_probe, null, struct(node, fingerprint))) AS entries"
            ),
            F.expr(
                "collect_list(if(is_probe, struct(node, fingerprint), null)) AS probes"
            ),
        )
        .filter("array_max(probes.node) > array_min(entries.node)")
        .select("entries", "probes")
        .mapInArrow(find_edges, "node long, neighbour long")
    )


def _contract_edges(
    nodes: DataFrame, edges: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge connected nodes by replacing each node id with its component id."""
    joined = nodes.join(connected_components(edges, store), "node", "left")
    return store(
        joined.select(F.coalesce("component", "node").alias("node"), "fingerprint")
    )


def _renumber_by_size(
    nodes: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Renumber nodes by the log2 of their fingerprint count, so much larger nodes get smaller ids."""
    new_id = F.expr("monotonically_increasing_id() - shiftleft(floor(log2(size)), 57)")
    id_mapping = store(
        nodes.groupBy("node")
        .agg(F.count("*").alias("size"))
        .withColumn("number", new_id)
    )
    return store(
        lookup_join(nodes, id_mapping, ["node"], "size").selectExpr(
            "number AS node", "fingerprint"
        )
    )


def hamming_components(
    fingerprints: DataFrame,
    plan: ProbePlan,
    store: Callable[[DataFrame], DataFrame],
    tile_side: int = _TILE_SIDE,
) -> DataFrame:
    """Label each distinct ``fingerprint`` with its connected ``component``, linking pairs within the plan's distance.

    The input is scanned several times. Cost estimates and tiling affect only performance, not correctness.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.route(batch)

    def run_pass(
        nodes: DataFrame, assign_tiles: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        routed = nodes.mapInArrow(
            route_batches, "node long, fingerprint long, bucket long, is_probe boolean"
        )
        skewed_buckets = store(_find_skewed_buckets(routed, tile_side))
        grids = lookup_join(
            routed, skewed_buckets, ["bucket"], "weight", skewed_buckets.count()
        )
        return (
            _contract_edges(nodes, _links(assign_tiles(grids), plan.distance), store),
            skewed_buckets,
        )

    nodes, skewed_buckets = run_pass(
        fingerprints.selectExpr("fingerprint AS node", "fingerprint"),
        _salt_skewed_buckets,
    )
    if not skewed_buckets.isEmpty():
        nodes, _ = run_pass(_renumber_by_size(nodes, store), _replicate_across_tiles)
    return nodes.withColumnRenamed("node", "component")
