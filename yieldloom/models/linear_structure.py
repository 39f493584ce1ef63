"""Principal component analysis (PCA) and forward stepwise selection over the qualifying raw sensors.

Both need only the sensor correlation matrix, which Spark computes in one pass with missing readings mean-imputed.
The matrix size is independent of the number of runs, so the linear algebra runs on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.analysis.sensors import get_qualifying_sensors
from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import passed
from yieldloom.operators.covariance import compute_scatter_matrix, to_correlation
from yieldloom.session import create_small_dataframe

MIN_R_SQUARED_GAIN = 1e-9
R_SQUARED_TIE_TOLERANCE = 1e-10
# A sensor whose residual variance fraction is below this threshold is collinear with the selected sensors.
MIN_RESIDUAL_VARIANCE_FRACTION = 1e-12


def compute_principal_components(
    raw_df: DataFrame, num_components: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top components' eigenvalues and loadings, each signed so its largest-magnitude loading is positive."""
    sensors = get_qualifying_sensors(raw_df, settings)
    sensor_cols = [sensor.column_name for sensor in sensors]
    scatter = compute_scatter_matrix(
        raw_df, sensor_cols, [sensor.mean for sensor in sensors]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(to_correlation(scatter))
    rows = []
    for component in range(1, min(num_components, len(sensor_cols)) + 1):
        eigenvalue, eigenvector = (
            float(eigenvalues[-component]),
            eigenvectors[:, -component],
        )
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        rows += [
            (component, col_name, eigenvalue, eigenvalue / len(sensor_cols), loading)
            for col_name, loading in zip(sensor_cols, loadings.tolist(), strict=True)
        ]
    schema = "component int, column_name string, eigenvalue double, explained_share double, loading double"
    return create_small_dataframe(raw_df.sparkSession, rows, schema)


def select_sensors_stepwise(
    raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Iteratively select the sensor with the largest R-squared gain in a least-squares fit of the pass/fail label."""
    sensors = get_qualifying_sensors(raw_df, settings)
    sensor_cols = [sensor.column_name for sensor in sensors]
    pass_rate = raw_df.agg(F.avg(passed(settings))).first()[0]
    steps = []
    if sensor_cols and 0 < pass_rate < 1:
        labelled_df = raw_df.withColumn("pass_fail", passed(settings))
        scatter = compute_scatter_matrix(
            labelled_df,
            [*sensor_cols, "pass_fail"],
            [*(sensor.mean for sensor in sensors), pass_rate],
        )
        steps = _run_forward_selection(
            to_correlation(scatter), settings.n_sensors or len(scatter)
        )
    rows = [
        (step, sensor_cols[index], r_squared)
        for step, (index, r_squared) in enumerate(steps, start=1)
    ]
    return create_small_dataframe(
        raw_df.sparkSession, rows, "step int, column_name string, r_squared double"
    )


def _run_forward_selection(
    residual: np.ndarray, max_steps: int
) -> list[tuple[int, float]]:
    """Run greedy forward selection and return (sensor index, R-squared) for each step.

    The input is a correlation matrix whose last column is the label. Projecting each selected sensor out of the
    matrix reduces every candidate's gain to a single ratio, so no regression needs to be fitted.
    """
    steps = []
    for _ in range(max_steps):
        residual_var = np.diag(residual)[:-1]
        gains = np.zeros(len(residual_var))
        np.divide(
            residual[:-1, -1] ** 2,
            residual_var,
            out=gains,
            where=residual_var > MIN_RESIDUAL_VARIANCE_FRACTION,
        )
        if gains.max() <= MIN_R_SQUARED_GAIN:
            break
        best_index = int(np.argmax(gains >= gains.max() - R_SQUARED_TIE_TOLERANCE))
        residual = (
            residual
            - np.outer(residual[best_index], residual[best_index])
            / residual[best_index, best_index]
        )
        steps.append((best_index, float(1 - residual[-1, -1])))
    return steps
