"""Estimate import durations from per-table row counts."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.layout import Layout
from docmart.scratch import materialize
from docmart.sources.event_log import SUCCESS, read_events

# Relative singular value cutoff below which the standardised features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def predict_durations(log_lines: DataFrame, layout: Layout) -> DataFrame:
    """Return each successful import with its fitted duration and ``slowness`` (actual / fitted)."""
    features = {
        f"rows_{i}": f"""aggregate(map_entries(by_table), 0D, (total, entry) ->
            total + if(lower(entry.key) = '{table.name.lower()}', coalesce(entry.value, 0), 0))"""
        for i, table in enumerate(layout.below_anchors)
    }
    imports = materialize(
        read_events(log_lines, SUCCESS)
        .filter("duration_ms IS NOT NULL")
        .selectExpr(
            "line_id",
            "file_name",
            "duration_ms",
            *(
                f"coalesce({count_expr}, 0) AS {name}"
                for name, count_expr in features.items()
            ),
        )
    )
    fitted = fit_least_squares(imports, list(features), "duration_ms")
    return imports.withColumn("expected_ms", fitted).selectExpr(
        "line_id",
        "file_name",
        "duration_ms",
        "expected_ms",
        "duration_ms / greatest(expected_ms, 1) AS slowness",
    )


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Fit ordinary least squares with an intercept and return the fitted values as a column.

    One aggregation computes the means and a second the centred cross-product sums. Taking the
    minimum-norm solution of the resulting small system handles constant and collinear features.
    """
    names = [*features, target]
    means = [
        mean or 0.0
        for mean in df.selectExpr(*(f"avg({name})" for name in names)).head()
    ]
    centred = [f"({name} - ({mean!r}D))" for name, mean in zip(names, means)]
    upper = np.triu_indices(len(names))
    sums = df.selectExpr(
        *(f"sum({centred[i]} * {centred[j]})" for i, j in zip(*upper))
    ).head()
    covariance = np.zeros((len(names), len(names)))
    covariance[upper] = covariance.T[upper] = [total or 0.0 for total in sums]

    scale = np.sqrt(np.diag(covariance)[:-1])
    scale[scale == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    solution = np.linalg.lstsq(
        correlation, covariance[:-1, -1] / scale, rcond=_COLLINEARITY_TOLERANCE
    )[0]
    terms = (
        f"{x} * ({slope!r}D)" for x, slope in zip(centred, (solution / scale).tolist())
    )
    return F.expr(" + ".join([f"{means[-1]!r}D", *terms]))
