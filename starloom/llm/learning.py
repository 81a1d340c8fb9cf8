"""Shared training utilities: label cleaning, sampling and gradient descent."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

Weights = dict[str, np.ndarray]


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``. Other values are ignored, and conflicts resolve to 1."""
    non_null_labels = labels.select(
        col("doc_id").cast("long"), col("label").try_cast("int")
    ).dropna()
    return (
        non_null_labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of ``doc_id``."""
    sample_key = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    # Prefilter so that, with many partitions, each task does not send a full sample of its own to the limit.
    return (
        df.filter(sample_key <= 2 * max_rows / max(df.count(), 1))
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return np.tanh(values * 0.5) * 0.5 + 0.5


def init_weight_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialize weights that preserve input variance (LeCun normal). The fan-in is the second-to-last dimension."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)


def scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum ``values`` by ``row_indices`` into a new matrix with ``num_rows`` rows."""
    sums = np.zeros((num_rows, values.shape[1]), values.dtype)
    np.add.at(
        sums.ravel(),
        np.arange(sums.size).reshape(sums.shape).take(row_indices, 0).ravel(),
        values.ravel(),
    )
    return sums


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Update the weights that have a gradient."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0, 0))
            mean, mean_sq = self._moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.99 * mean_sq + 0.01 * gradient * gradient,
            )
            self._weights[name] -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-6)
            # Keep the moments of unused rows from decaying into subnormal floats, which are very slow on CPUs.
            mean += 1e-20
            mean_sq += 1e-20


class SparseAdam:
    """:class:`Adam` with sparse row updates for large embedding tables. Unused rows and their moments are unchanged."""

    def __init__(self, table: np.ndarray):
        self._table, self._steps = table, 0
        self._means = np.zeros_like(table)
        self._squares = np.zeros_like(table)

    def step(
        self, rows: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Update the given ``rows``, which must be distinct."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        mean = self._means[rows] = 0.9 * self._means.take(rows, 0) + 0.1 * gradient
        mean_sq = self._squares[rows] = (
            0.99 * self._squares.take(rows, 0) + 0.01 * gradient * gradient
        )
        self._table[rows] = self._table.take(rows, 0) - learning_rate * mean / (
            np.sqrt(mean_sq) + 1e-6
        )
