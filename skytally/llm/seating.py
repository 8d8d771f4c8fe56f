"""Vectorised Gibbs step for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish (word type), so only those
counts are sampled. With strength a, discount d and T tables, a seating's weight has the factor Gamma(a / d + T) d^T.
Writing this Gamma function as an integral introduces an auxiliary variable g ~ Gamma(a / d + T). Given g and each
dish's parent probability p, dishes are independent, and c customers occupy t tables with probability proportional to
S(c, t) (d g p)^t, where S is the generalised Stirling number. A restaurant can thus be split over any number of tasks.

Random numbers are derived by hashing keys, so samples are deterministic across partitionings and task retries.
"""

import itertools

import numpy as np

from skytally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slice_by_budget,
)
from skytally.llm.words import mixed

MAX_TABULATED_CUSTOMERS = 1024
_CELLS_PER_BATCH = 50_000


def _uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    return ((mixed(keys, salt) >> 12) + 0.5) / 2**52


def _normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_uniform(keys, 1))) * np.cos(
        2 * np.pi * _uniform(keys, 2)
    )


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample one Gamma variate per key using the rejection method of Marsaglia and Tsang (2000)."""
    samples = np.zeros(len(shapes))
    pending = np.arange(len(shapes))
    for attempt in itertools.count():
        if not len(pending):
            return samples * _uniform(keys, 0) ** (1 / shapes)
        attempt_keys = mixed(keys[pending], attempt)
        scale = shapes[pending] + 2 / 3
        normal = _normal(attempt_keys)
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100) ** 3
        samples[pending] = scale * cube
        pending = pending[
            np.log(_uniform(attempt_keys, 3))
            >= normal**2 / 2 + scale * (1 - cube + np.log(cube))
        ]


def log_stirling(n_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) by recurrence: each new customer either starts a table or joins an existing one."""
    log_s = np.full((n_customers + 1, n_customers + 1), -np.inf)
    table_counts = np.arange(1, n_customers + 1)
    np.fill_diagonal(log_s, 0)
    for c in range(1, n_customers):
        existing_table_term = log_s[c, 1 : c + 1] + np.log(
            c - discount * table_counts[:c]
        )
        log_s[c + 1, 1 : c + 1] = np.logaddexp(log_s[c, :c], existing_table_term)
    return log_s


def _sample_exact(
    customers: np.ndarray, rates: np.ndarray, log_s: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    dish_idx = lengths_to_parent_indices(customers)
    tables = concat_ranges(1, customers)
    offsets = lengths_to_offsets(customers)
    log_weights = log_s[customers[dish_idx], tables] + tables * np.log(rates)[dish_idx]
    cum_weights = np.append(
        0,
        np.cumsum(
            np.exp(
                log_weights - np.maximum.reduceat(log_weights, offsets[:-1])[dish_idx]
            )
        ),
    )
    targets = cum_weights[offsets[:-1]] + _uniform(keys, 0) * np.diff(
        cum_weights[offsets]
    )
    return np.searchsorted(cum_weights, targets) - offsets[:-1]


def _sample_normal_approximation(
    customers: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample table counts from the normal approximation for large customer counts.

    The mean and variance come from the saddle point of the exact distribution's generating function.
    """
    extra_customers = customers - 1
    low = np.full(len(rates), -600.0)
    high = np.zeros(len(rates))
    for _ in range(64):
        mid = (low + high) / 2
        exceeds_target = (
            -np.expm1(mid) * rates * np.exp((discount - 1) * mid) > extra_customers
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = -np.expm1(discount * low) * rates / discount
    variance = np.maximum(
        0, mean - extra_customers / (1 + (1 - discount) * np.expm1(-low))
    )
    return np.rint(1 + mean + np.sqrt(variance) * _normal(keys))


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the table count for each dish, given its customer count and its rate d g p."""
    tables = np.ones(len(customers), np.int64)
    is_large = customers > MAX_TABULATED_CUSTOMERS
    tables[is_large] = _sample_normal_approximation(
        customers[is_large], rates[is_large], discount, keys[is_large]
    )
    exact_idx = np.flatnonzero(~is_large & (customers > 1))
    log_s = log_stirling(customers[exact_idx].max(initial=1), discount)
    for span in slice_by_budget(customers[exact_idx], _CELLS_PER_BATCH):
        dish_idx = exact_idx[span]
        tables[dish_idx] = _sample_exact(
            customers[dish_idx], rates[dish_idx], log_s, keys[dish_idx]
        )
    return np.clip(tables, 1, customers)
