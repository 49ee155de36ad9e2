"""Error metrics as aggregate expressions. A residual is measured energy minus prediction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, when


def mae(residual: Column) -> Column:
    return avg(F.abs(residual))


def mse(residual: Column) -> Column:
    return avg(residual * residual)


def rmse(residual: Column) -> Column:
    return sqrt(mse(residual))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def cell_mse(prediction: Column) -> Column:
    """Compute the MSE over all readings using only the output of ``summarize_cells``.

    The prediction is constant within a cell, so the cell's MSE is its variance plus its squared
    bias, where bias is the cell mean minus the prediction.
    """
    bias = col("mean_energy") - prediction
    return weighted_mean(col("energy_variance") + bias * bias, col("reading_count"))


def cell_rmse(prediction: Column) -> Column:
    return sqrt(cell_mse(prediction))


def residual_sums(residual: Column) -> list[Column]:
    """Return partial aggregates that ``errors_from_sums`` can roll up into coarser groups."""
    return [
        F.count(residual).alias("reading_count"),
        F.sum(residual).alias("residual_sum"),
        F.sum(F.abs(residual)).alias("absolute_sum"),
        F.sum(residual * residual).alias("square_sum"),
    ]


def errors_from_sums() -> list[Column]:
    """Aggregate rows of ``residual_sums`` into reading_count, bias, mae and rmse."""
    count = F.sum("reading_count")
    return [
        count.alias("reading_count"),
        (F.sum("residual_sum") / count).alias("bias"),
        (F.sum("absolute_sum") / count).alias("mae"),
        sqrt(F.sum("square_sum") / count).alias("rmse"),
    ]
