"""A partitioned Parquet table with atomic commits on a plain file system.

A commit writes new directories for the affected partitions, then publishes a small manifest listing the active
directories. Until the manifest exists, readers see the previous version. Nothing is overwritten or deleted.

Revisions are merge-on-read and write only the changed rows. Each records the position of the stored row it
supersedes, and readers filter out superseded rows until the revisions are compacted.
"""

import math
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.literals import LOSSLESS_JSON_OPTIONS
from skytally.functions.times import SECONDS_PER_DAY
from skytally.operators.joins import broadcast_if_small
from skytally.sources.locations import Location
from skytally.sources.workspace import create_local_dataframe

_ROWS_PER_PARTITION = 5_000_000
_MAX_BUCKETS = 4096
_KEYS_PER_RANGE = 1_000_000
_SMALL_PARTITION_COUNT = 8
# Compact a partition once it spans more directories than this, which amortises the rewrite over 64 revisions.
_MAX_FOLDERS = 64

# Metadata columns: a stored row's position, and a tombstone flag for revision rows that only delete that row.
PLACE, IS_REMOVAL = "_place", "_is_removal"
_REVISION_FIELDS = f"{PLACE} struct<file: bigint, row: bigint>, {IS_REMOVAL} boolean"

# Periods are sized on the assumption that most of a table's rows fall within five years.
MAX_PERIOD_DAYS = 1826


def partition_by_bucket(column: str, expected_rows: int) -> str:
    """Return a partition expression that hashes ranges of consecutive integer keys into buckets.

    A delivery of sequential keys then touches few buckets, while scattered keys are still distributed evenly.
    """
    num_buckets = min(
        _MAX_BUCKETS,
        max(_SMALL_PARTITION_COUNT, math.ceil(expected_rows / _ROWS_PER_PARTITION)),
    )
    return f"pmod(xxhash64({column} div {_KEYS_PER_RANGE}), {num_buckets})"


def partition_by_period(column: str, expected_rows: int = 0) -> str:
    """Return a partition expression for ascending time periods: years for a small table, days for a very large one.

    The default suits per-minute or per-day aggregate tables, whose size is bounded by their time range.
    """
    period_days = math.ceil(
        MAX_PERIOD_DAYS / max(1, expected_rows / _ROWS_PER_PARTITION)
    )
    return f"floor(unix_seconds({column}) / {period_days * SECONDS_PER_DAY})"


class ChangeId(NamedTuple):
    """The idempotency key of a commit: a delivery name, or a stream and its batch ID."""

    source: str
    number: int = 0
    fingerprint: str | None = None


class ReusedNameError(ValueError):
    """Raised when a delivery reuses the name of a previously merged one but contains different rows."""


class StoredTable:
    """A versioned Parquet table that supports one writer at a time.

    A new table needs a ``schema`` and an integer SQL expression for ``partitioning``. An existing table ignores both.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partitioning: str = "0",
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._state = {
            "version": 0,
            "schema": schema,
            "partitioning": partitioning,
            "changes": {},
            "folders": {},
        }
        self._state |= {"revisions": [], "fingerprints": {}}
        if versions := (self._folder / "versions").names():
            self._state |= (self._folder / f"versions/{versions[-1]}").read_json()
        elif schema is None:
            raise FileNotFoundError(f"There is no stored table at {path}")

    @property
    def partition(self) -> Column:
        """The partition expression, aliased as ``part``."""
        return F.expr(self._state["partitioning"]).cast("long").alias("part")

    def partitions(self) -> list[int]:
        """Return the non-empty partitions in ascending order."""
        return sorted(map(int, self._state["folders"]))

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of ``df``."""
        return {row["part"] for row in df.select(self.partition).distinct().collect()}

    def has(self, change_id: ChangeId) -> bool:
        """Return whether this change has already been committed."""
        return change_id.number < self.next_change(change_id.source).number

    def next_change(self, source: str) -> ChangeId:
        """Return the next uncommitted change ID for ``source``."""
        return ChangeId(source, self._state["changes"].get(source, -1) + 1)

    def delivery(self, name: str, df: DataFrame) -> ChangeId:
        """Return a delivery's change ID, using a content fingerprint to detect duplicates under any name."""
        hashes = F.xxhash64(
            F.to_json(F.struct(*df.columns), LOSSLESS_JSON_OPTIONS)
        ).cast("decimal(20)")
        fingerprint = "{}:{}".format(*df.agg(F.count("*"), F.sum(hashes)).first())
        known = self._state["fingerprints"]
        if known.get(name, fingerprint) != fingerprint:
            raise ReusedNameError(
                f"A delivery named {name} was merged already, and it had other rows"
            )
        return ChangeId(
            next((source for source in known if known[source] == fingerprint), name),
            0,
            fingerprint,
        )

    def _scan(
        self,
        partitions: Collection[int] | None,
        only_dirs: Collection[str] | None = None,
    ) -> DataFrame | None:
        paths = [
            f"{self._folder.path}/data/{dir_name}/part={partition}"
            for partition, dirs in self._state["folders"].items()
            if partitions is None or int(partition) in partitions
            for dir_name in dirs
            if only_dirs is None or dir_name in only_dirs
        ]
        return (
            self._spark.read.schema(self._stored_schema).parquet(*paths)
            if paths
            else None
        )

    @property
    def _stored_schema(self) -> str:
        return f"{self._state['schema']}, {_REVISION_FIELDS}"

    def read_with_places(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``PLACE`` position column that revisions use to reference each row."""
        df = self._scan(partitions)
        revisions_df = self._scan(partitions, self._state["revisions"])
        if df is None:
            return create_local_dataframe(self._spark, [], self._stored_schema).drop(
                IS_REMOVAL
            )
        # Hash the path relative to the data directory so that the table can be moved.
        file_id = F.xxhash64(F.substring_index("_metadata.file_path", "/", -3))
        position = F.struct(
            file_id.alias("file"), F.col("_metadata.row_index").alias("row")
        )
        df = df.withColumn(PLACE, position)
        if revisions_df is not None:
            superseded_df = broadcast_if_small(
                revisions_df.select(PLACE).filter(F.col(PLACE).isNotNull())
            )
            df = (
                df.filter(f"{IS_REMOVAL} IS NOT TRUE")
                .join(superseded_df, PLACE, "left_anti")
                .select(df.columns)
            )
        return df.drop(IS_REMOVAL)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self.read_with_places(partitions).drop(PLACE)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from earlier versions or aborted commits, for a retention job to delete."""
        data_dir = self._folder / "data"
        active_dirs = self._state["folders"]
        return [
            (data_dir / dir_name / entry).path
            for dir_name in data_dir.names()
            for entry in (data_dir / dir_name).names()
            if dir_name not in active_dirs.get(entry.removeprefix("part="), ())
        ]

    def gathered(self, df: DataFrame, partitions: Collection[int]) -> DataFrame:
        """Rebalance rows that span many partitions to avoid writing small files.

        Rebalancing assigns a small partition to one write task and splits a large one across many.
        """
        if len(partitions) <= _SMALL_PARTITION_COUNT:
            return df
        return (
            df.withColumn("part", self.partition).hint("rebalance", "part").drop("part")
        )

    def append(self, change_id: ChangeId, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._commit(change_id, df, keep_stored=True)

    def replace_partitions(self, change_id: ChangeId, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._commit(change_id, df, keep_stored=False)

    def revise(self, change_id: ChangeId, df: DataFrame) -> None:
        """Upsert ``df``. Each row replaces the stored row at its ``PLACE`` in the same partition, if any.

        Rows whose optional ``IS_REMOVAL`` column is true only delete the referenced row.
        """
        self._commit(
            change_id, df, keep_stored=True, is_revision=bool(self._state["folders"])
        )
        self.compact(max_folders=_MAX_FOLDERS)

    def merge(
        self,
        change_id: ChangeId,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to their union with ``df``. Suits aggregates."""
        if not self.has(change_id):
            affected = self.partitions_of(df)
            self.replace_partitions(
                change_id,
                self.gathered(merge_fn(self.read(affected).unionByName(df)), affected),
            )

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite each partition that spans more than ``max_folders`` directories into a single directory."""
        fragmented = {
            int(partition)
            for partition, dirs in self._state["folders"].items()
            if len(dirs) > max_folders
        }
        if fragmented:
            df = self.gathered(self.read(fragmented), fragmented)
            self._commit(
                self.next_change("compaction"),
                df,
                keep_stored=False,
                emptied=fragmented,
            )

    def _commit(
        self,
        change_id: ChangeId,
        df: DataFrame,
        keep_stored: bool,
        is_revision: bool = False,
        emptied: Collection = (),
    ) -> None:
        if self.has(change_id):
            return
        active_dirs = {
            key: dirs
            for key, dirs in self._state["folders"].items()
            if int(key) not in emptied
        }
        dir_name = uuid.uuid4().hex
        commit_dir = self._folder / f"data/{dir_name}"
        columns = StructType.fromDDL(self._state["schema"]).names
        metadata_columns = [
            column
            for column in (PLACE, IS_REMOVAL)
            if is_revision and column in df.columns
        ]
        df.select(*columns, *metadata_columns, self.partition).write.partitionBy(
            "part"
        ).parquet(commit_dir.path)
        for partition in (entry.removeprefix("part=") for entry in commit_dir.names()):
            active_dirs[partition] = (
                [*active_dirs.get(partition, []), dir_name]
                if keep_stored
                else [dir_name]
            )

        revisions = {*self._state["revisions"], *([dir_name] if is_revision else [])}
        fingerprint = (
            {change_id.source: change_id.fingerprint} if change_id.fingerprint else {}
        )
        manifest = self._state | {
            "version": self._state["version"] + 1,
            "changes": self._state["changes"] | {change_id.source: change_id.number},
            "fingerprints": self._state["fingerprints"] | fingerprint,
            "folders": active_dirs,
            "revisions": sorted(revisions & set().union(*active_dirs.values())),
        }
        (self._folder / f"versions/{manifest['version']:010d}.json").write_json(
            manifest
        )
        self._state = manifest
