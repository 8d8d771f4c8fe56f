"""Select the number of clusters by increasing k until the cost plateaus (elbow method)."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.kmeans import (
    MAX_ITERATIONS,
    Fit,
    CentroidInitializer,
    best_of,
    refine,
)
from skytally.operators.points import PointSet, point_set
from skytally.sources.workspace import create_local_dataframe

log = logging.getLogger(__name__)

MIN_GAIN = 0.01

Measure = Literal["sse", "rms"]

# Restarts and consecutive values of k are batched into shared passes of up to about this many centres.
_CENTRES_PER_PASS = 1200


@dataclass(frozen=True)
class SearchStep:
    """The result for one k. ``gain`` is the relative cost reduction; None for the first k or after a zero cost."""

    k: int
    fit: Fit
    cost: float
    gain: float | None


@dataclass(frozen=True)
class Search:
    """All search steps in order. The last is chosen; ``converged`` is whether it met the stopping criterion."""

    measure: Measure
    steps: list[SearchStep]
    converged: bool

    @property
    def chosen(self) -> SearchStep:
        return self.steps[-1]

    def report(self) -> dict:
        """Return the chosen k, whether the search converged, and the cost of every evaluated k."""
        return {
            "k": self.chosen.k,
            "n_points": self.chosen.fit.n_points,
            self.measure: self.chosen.cost,
            "converged": self.converged,
            "tried": [
                {"k": step.k, self.measure: step.cost, "gain": step.gain}
                for step in self.steps
            ],
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per evaluated k and centre."""
        rows = [
            (
                step.k,
                label,
                x,
                y,
                step.cost,
                step.gain,
                step is self.chosen,
                self.converged,
            )
            for step in self.steps
            for label, (x, y) in enumerate(step.fit.model.centres.tolist())
        ]
        schema = (
            f"k int, label int, longitude double, latitude double, {self.measure} double, "
            "gain double, chosen boolean, converged boolean"
        )
        return create_local_dataframe(spark, rows, schema)


def search_until_plateau(
    fits: Iterable[tuple[int, Fit]], measure: Measure, min_gain: float = MIN_GAIN
) -> Search:
    """Consume (k, fit) pairs until ``0 < gain < min_gain``. An equal or higher cost does not stop the search."""
    steps: list[SearchStep] = []
    for k, fit in fits:
        cost = getattr(fit, measure)
        gain = (
            (steps[-1].cost - cost) / steps[-1].cost
            if steps and steps[-1].cost
            else None
        )
        steps.append(SearchStep(k, fit, cost, gain))
        if gain is not None and 0 < gain < min_gain:
            return Search(measure, steps, converged=True)
    return Search(measure, steps, converged=False)


def _iter_best_fits(
    points: PointSet, ks: Sequence[int], tries: int, max_iterations: int, seed: int
) -> Iterator[Fit]:
    initializer = CentroidInitializer(points, max(ks), seed)
    for k_batch in batched(ks, max(1, _CENTRES_PER_PASS // (tries * max(ks)))):
        fits = refine(
            points,
            [initializer.draw(k) for k in k_batch for _ in range(tries)],
            max_iterations,
        )
        yield from map(best_of, batched(fits, tries))


def search_k(
    df: DataFrame,
    ks: Sequence[int],
    measure: Measure = "sse",
    min_gain: float = MIN_GAIN,
    tries: int = 3,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
) -> Search:
    """Fit the ascending ``ks`` until the summed (``sse``) or root mean (``rms``) squared distance plateaus.

    Each k is fitted with ``tries`` restarts, keeping the fit with the lowest cost over all points.
    """
    if not ks:
        raise ValueError("The range of k is empty")
    if measure not in ("sse", "rms"):
        raise ValueError(f"Unknown measure {measure!r}; choose 'sse' or 'rms'")
    with point_set(df) as points:
        fits = _iter_best_fits(points, ks, tries, max_iterations, seed)
        search = search_until_plateau(zip(ks, fits, strict=True), measure, min_gain)
    log.info("Search for k: %s", search.report())
    return search
