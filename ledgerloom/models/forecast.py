"""Forecasting each balance by a damped trend.

Loans and savings move steadily, while a current account wanders. So each file's average
daily change is carried forward, but only by as much as has proved right for files of its
steadiness. That damping is learned by forecasting the end of the history from its start.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.staging import materialize

_STABILITY_LEVELS = 5
_MIN_MOVEMENTS = 3

# The weight of the starting belief that a file's damping equals its level of steadiness.
_PRIOR_WEIGHT = 10.0


def forecast_amounts(
    movements: DataFrame, cut_off: date, trial_days: int = 90
) -> DataFrame:
    """Predict the `balance_movements` from `cut_off` on, using only the earlier ones.

    Returns those later rows with `last_amount`, the latest known, and `predicted_amount`.
    """
    movements = materialize(movements)
    history = movements.filter(F.col("balance_date") < cut_off)
    dampings = _fit_damping_factors(
        _extrapolate_trends(history, cut_off - timedelta(days=trial_days))
    )
    damping = F.coalesce("damping", "steadiness")
    change = damping * F.col("trend")
    predicted = F.round(F.col("last_amount") + change, 2).alias("predicted_amount")
    return (
        _extrapolate_trends(movements, cut_off)
        .join(F.broadcast(dampings), "steadiness", "left")
        .select("file_id", "balance_date", "amount", "last_amount", predicted)
    )


def _extrapolate_trends(movements: DataFrame, cut_off: date) -> DataFrame:
    """The rows from `cut_off` on, each with the `trend` that its file's past would add by then."""
    is_past = F.col("balance_date") < cut_off
    movement = F.col("movement")
    days = F.datediff("balance_date", "previous_date")
    net = F.sum(movement).cast("double")
    gross = F.sum(F.abs(movement)).cast("double")
    level = (
        F.round(F.try_divide(F.abs(net), gross) * _STABILITY_LEVELS) / _STABILITY_LEVELS
    )
    pasts = (
        movements.filter(is_past)
        .groupBy("file_id")
        .agg(
            F.max("balance_date").alias("last_date"),
            F.max_by("amount", "balance_date").alias("last_amount"),
            (net / F.sum(days)).alias("daily_change"),
            F.avg(F.abs(movement) / F.sqrt(days)).alias("daily_noise"),
            F.when(F.count(movement) >= _MIN_MOVEMENTS, level).alias("steadiness"),
        )
        .fillna(0.0, ["daily_change", "daily_noise", "steadiness"])
    )
    days_ahead = F.datediff("balance_date", "last_date")
    return (
        movements.filter(~is_past)
        .join(pasts, "file_id")
        .withColumn("trend", F.col("daily_change") * days_ahead)
        .withColumn("noise", F.col("daily_noise") * F.sqrt(days_ahead))
    )


def _fit_damping_factors(trials: DataFrame) -> DataFrame:
    """Per level of steadiness, one row: least squares in units of each file's own noise."""
    expected = F.col("trend") / F.col("noise")
    actual = (F.col("amount") - F.col("last_amount")) / F.col("noise")
    slope = (F.sum(expected * actual) + F.col("steadiness") * _PRIOR_WEIGHT) / (
        F.sum(expected * expected) + _PRIOR_WEIGHT
    )
    damping = F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), slope)), 3)
    return (
        trials.filter(F.col("noise") > 0)
        .groupBy("steadiness")
        .agg(damping.alias("damping"))
    )
