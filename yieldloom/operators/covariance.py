"""Pairwise cross products for hundreds of sensors.

Spark has no aggregate for a matrix product, and one aggregate per pair of sensors would be tens of thousands
of expressions. Each task therefore multiplies its own Arrow batches with NumPy and emits one partial matrix,
which Spark sums element-wise. The runs are never shuffled or self-joined, and the size of the result depends
only on the number of sensors.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.readings import SLOT, unpivot_readings, readings_array
from yieldloom.session import coalesce_large_input, repartition_small_input

CENTRE_SAMPLE_ROWS = 400


def compute_pairwise_correlations(runs: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for each slot pair `a` < `b` over the `shared_runs` where both readings are present.

    Readings are centred on a median to avoid catastrophic cancellation when the mean is large relative to the
    variance. For nearly complete sensors, centring also makes a sensor that is constant over the shared runs
    exactly zero there, so its `r` is null.
    """

    def compute_products(values: np.ndarray, present: np.ndarray) -> list[np.ndarray]:
        sums = values.T @ present
        squares = np.square(values).T @ present
        return [
            present.T @ present,
            values.T @ values,
            sums,
            sums.T,
            squares,
            squares.T,
        ]

    stat_names = ["n", "sum_ab", "sum_a", "sum_b", "sum_aa", "sum_bb"]
    totals = _sum_product_matrices(
        runs, sensors, _estimate_medians(runs, sensors), stat_names, compute_products
    ).filter("a < b")
    scaled_var_a = F.expr("n * sum_aa - sum_a * sum_a")
    scaled_var_b = F.expr("n * sum_bb - sum_b * sum_b")
    r = (
        F.expr("n * sum_ab - sum_a * sum_b")
        / F.sqrt(scaled_var_a)
        / F.sqrt(scaled_var_b)
    )
    clamped_r = F.when(
        (scaled_var_a > 0) & (scaled_var_b > 0),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)),
    )
    return totals.select(
        "a", "b", F.col("n").cast("long").alias("shared_runs"), clamped_r.alias("r")
    )


def compute_scatter_matrix(
    runs: DataFrame, columns: Sequence[str], means: Sequence[float]
) -> np.ndarray:
    """Compute the sums of products of deviations from `means`, imputing missing readings with the mean."""
    entries = _sum_product_matrices(
        runs, columns, means, ["total"], lambda values, _: [values.T @ values]
    ).toArrow()
    a, b, total = (entries[name].to_numpy() for name in ("a", "b", "total"))
    scatter = np.zeros((len(columns), len(columns)))
    scatter[a, b] = scatter[b, a] = total
    return scatter


def to_correlation(scatter: np.ndarray) -> np.ndarray:
    """Convert a scatter or covariance matrix to a correlation matrix. Assumes no constant columns."""
    scale = np.sqrt(np.diag(scatter))
    return scatter / np.outer(scale, scale)


def _estimate_medians(runs: DataFrame, sensors: Sequence[str]) -> list[float]:
    """Estimate each sensor's median from a small sample. The estimates are used only for centring."""
    sample = runs.sample(
        fraction=min(1.0, CENTRE_SAMPLE_ROWS / max(1, runs.count())), seed=0
    )
    medians = dict(
        unpivot_readings(sample, sensors)
        .groupBy(SLOT)
        .agg(F.median("reading"))
        .collect()
    )
    return [medians.get(slot) or 0.0 for slot in range(len(sensors))]


def _sum_product_matrices(
    runs: DataFrame,
    columns: Sequence[str],
    centres: Sequence[float],
    stat_names: Sequence[str],
    product_fn: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
) -> DataFrame:
    """Sum square matrices over all batches and return their upper triangles, one row per entry (`a`, `b`).

    `product_fn` receives a batch's centred readings (zero where missing) and a mask that is 1 where they are present.
    """
    num_columns = len(columns)
    centre_vector = np.asarray(centres, dtype=float)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            values = (
                batch.column(0)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), num_columns)
                - centre_vector
            )
            missing = np.isnan(values)
            values[missing] = 0.0
            matrices = np.stack(product_fn(values, 1.0 - missing))
            totals = matrices if totals is None else totals + matrices
        if totals is not None:
            a, b = np.triu_indices(num_columns)
            yield pa.record_batch(
                [a.astype("int32"), b.astype("int32"), *totals[:, a, b]],
                names=["a", "b", *stat_names],
            )

    schema = ", ".join(["a int", "b int", *(f"{name} double" for name in stat_names)])
    vectors = coalesce_large_input(
        repartition_small_input(runs.select(readings_array(columns).alias("readings")))
    )
    return (
        vectors.mapInArrow(compute_partial_sums, schema)
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in stat_names))
    )
