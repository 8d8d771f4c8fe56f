"""A clustering model that assigns rows to the nearest centroid by ``longitude`` and ``latitude``."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.geometry import AXES, has_position
from skytally.kernels.centres import nearest
from skytally.sources.locations import Location
from skytally.sources.workspace import create_local_dataframe

CENTROID_SCHEMA = "label int, centroid array<double>"

# Centroids are serialized to every task, so their number is capped.
MAX_CENTRES = 100_000

# Beyond this the generated Java method grows too long for the JIT compiler, and NumPy is faster.
_MAX_INLINE_CENTRES = 12


@dataclass(frozen=True, eq=False)
class Clustering:
    """A fitted clustering model. Row ``i`` of ``centres`` holds the longitude and latitude of cluster ``i``."""

    centres: np.ndarray

    def __post_init__(self) -> None:
        if self.k > MAX_CENTRES:
            raise ValueError(
                f"A clustering may have at most {MAX_CENTRES} centres, not {self.k}"
            )

    @property
    def k(self) -> int:
        return len(self.centres)

    def nearest_label(self) -> Column:
        """Return the nearest centroid's label (the lowest on ties), or null for missing or non-finite coordinates."""
        if not self.k:
            return F.lit(None).cast("int")
        if self.k > _MAX_INLINE_CENTRES:
            return F.when(has_position(), self._search()["label"])
        distances = f"array({self._inline_distances()})"
        one_based_index = F.expr(
            f"int(array_position({distances}, array_min({distances})))"
        )
        # Keep the repeated array expression outside the conditional so that Spark evaluates it only once.
        return one_based_index - F.when(has_position(), 1)

    def nearest_squared_distance(self) -> Column:
        """Return the squared distance to the nearest centroid, or null for missing or non-finite coordinates."""
        if not self.k:
            return F.lit(None).cast("double")
        if self.k > _MAX_INLINE_CENTRES:
            return F.when(has_position(), self._search()["distance"])
        return F.when(
            has_position(),
            F.expr(f"least(double('Infinity'), {self._inline_distances()})"),
        )

    def _inline_distances(self) -> str:
        return ", ".join(
            f"(longitude - {x!r}D) * (longitude - {x!r}D) + (latitude - {y!r}D) * (latitude - {y!r}D)"
            for x, y in self.centres.tolist()
        )

    def _search(self) -> Column:
        centres = self.centres

        @F.arrow_udf("label int, distance double")
        def nearest_centre(longitude: pa.Array, latitude: pa.Array) -> pa.Array:
            points = np.vstack(
                [axis.to_numpy(zero_copy_only=False) for axis in (longitude, latitude)]
            )
            labels, distances = nearest(points, centres)
            return pa.StructArray.from_arrays(
                [labels.astype(np.int32), distances], ["label", "distance"]
            )

        return nearest_centre(*(F.col(axis).cast("double") for axis in AXES))

    def assign(self, df: DataFrame, out: str = "label") -> DataFrame:
        """Add each row's cluster label as ``out``. Rows without valid coordinates get null."""
        return df.withColumn(out, self.nearest_label())

    def assign_points(self, df: DataFrame) -> DataFrame:
        """Filter to rows with valid coordinates and add their cluster ``label``."""
        # Coalesce marks the label as non-nullable; otherwise Spark would recompute it for a null check before a join.
        return df.filter(has_position()).withColumn(
            "label", F.coalesce(self.nearest_label(), F.lit(-1))
        )

    def join_centres(
        self, df: DataFrame, label_col: str = "label", how: str = "inner"
    ) -> DataFrame:
        """Add ``centre_longitude`` and ``centre_latitude`` with a broadcast join on ``label_col``."""
        centres = self.coordinates(df.sparkSession).toDF(
            label_col, "centre_longitude", "centre_latitude"
        )
        return df.join(F.broadcast(centres), label_col, how).select(
            *df.columns, *centres.columns[1:]
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster, with its ``label`` and its ``centroid`` as a [longitude, latitude] array."""
        return create_local_dataframe(
            spark, enumerate(self.centres.tolist()), CENTROID_SCHEMA
        )

    def coordinates(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster, with the centroid in ``longitude`` and ``latitude`` columns."""
        return self.table(spark).select(
            "label", *(F.col("centroid")[i].alias(axis) for i, axis in enumerate(AXES))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        model_dir = Location(spark, path)
        model_dir.require_absent()
        (model_dir / "clustering.json").write_json(
            {"axes": AXES, "centres": self.centres.tolist()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        """Load a model written by :meth:`save`, or an MLlib ``KMeansModel`` trained on longitude and latitude."""
        model_dir = Location(spark, path)
        if (model_dir / "metadata").exists():
            centres = KMeansModel.load(path).clusterCenters()
        else:
            centres = (model_dir / "clustering.json").read_json()["centres"]
        return cls(np.array(centres, float).reshape(len(centres), len(AXES)))


def load_clusterings(catalog: DataFrame, *names: str) -> dict[str, Clustering]:
    """Load the named models (all by default) from a table of ``model``, ``label`` and ``centroid`` rows."""
    selected = catalog.filter(F.col("model").isin(*names)) if names else catalog
    rows = selected.select("model", "label", "centroid").take(MAX_CENTRES + 1)
    if len(rows) > MAX_CENTRES:
        raise ValueError(
            f"The saved clusterings hold more than {MAX_CENTRES} centres; load fewer at a time"
        )
    centres_by_model = defaultdict(list)
    for model, label, centroid in sorted(rows):
        if label != len(centres_by_model[model]):
            raise ValueError(
                f"The labels of saved clustering {model!r} are not 0 to k-1, each once"
            )
        centres_by_model[model].append(centroid)
    missing = [name for name in names if name not in centres_by_model]
    if missing:
        raise LookupError(f"There are no saved clusterings named {missing}")
    return {
        model: Clustering(np.array(centres, float))
        for model, centres in centres_by_model.items()
    }
