"""Predict an account's type from its name and balance history.

The model is naive Bayes with leave-one-out prediction. Its counts are stored in a table, so an
account's own label can be subtracted exactly and each account is scored as if it were unseen.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import tokenize
from ledgerloom.models.features import tagged_feature
from ledgerloom.operators.histories import balance_movements, latest_rows
from ledgerloom.plans.staging import materialize

MIN_KNOWN_ACCOUNTS = 10

# Smoothing pseudo-count per feature, distributed across account types by their class priors.
_PRIOR_WEIGHT = 2.0


def predict_account_types(history: DataFrame, categories: DataFrame) -> DataFrame:
    """Return `known_type` and `predicted_type` for each account name in any file's latest row.

    A type is known if `categories` maps the name to exactly one type. Predictions are null when
    fewer than `MIN_KNOWN_ACCOUNTS` accounts have a known type.
    """
    known_types = (
        categories.groupBy("account_name")
        .agg(
            F.min("account_type").alias("known_type"),
            F.max("account_type").alias("last_type"),
        )
        .filter(F.col("known_type") == F.col("last_type"))
        .drop("last_type")
    )
    accounts = materialize(
        _build_account_features(history).join(known_types, "account_name", "left")
    )
    result = accounts.select("account_name", "known_type")
    known_count = accounts.filter(F.col("known_type").isNotNull()).count()
    if known_count < MIN_KNOWN_ACCOUNTS:
        return result.withColumn("predicted_type", F.lit(None).cast("string"))
    return result.join(_classify_unseen(accounts, known_count), "account_name")


def _build_account_features(history: DataFrame) -> DataFrame:
    """Build `features` per account name, using the longest history if files share a name."""
    history = materialize(history)
    movement = F.col("movement")
    scale = F.abs(F.avg("amount"))
    days = F.datediff("balance_date", "previous_date")
    yearly_growth = F.try_divide(
        F.sum(movement).cast("double") * 365, F.sum(days) * scale
    )
    volatility = F.try_divide(F.stddev(movement / F.sqrt(days)), scale)
    sign = F.signum(F.avg("amount"))
    balance_features = F.array(
        tagged_feature("size", sign, _magnitude_bucket(scale)),
        tagged_feature(
            "growth",
            sign,
            F.signum(yearly_growth),
            _magnitude_bucket(F.abs(yearly_growth)),
        ),
        tagged_feature("unrest", sign, _magnitude_bucket(volatility)),
        tagged_feature("rises", F.round(F.avg(F.signum(movement)) * 2)),
    )
    file_features = (
        balance_movements(history)
        .groupBy("file_id")
        .agg(balance_features.alias("traits"), F.count("*").alias("days"))
    )
    features = F.concat(
        F.array(F.lit("any account")),
        F.filter(tokenize(F.col("account_name")), lambda token: ~token.rlike("[0-9]")),
        F.coalesce("traits", F.array()),
    )
    return (
        latest_rows(history)
        .filter(F.col("account_name").isNotNull())
        .join(file_features, "file_id", "left")
        .groupBy("account_name")
        .agg(F.max_by("traits", F.struct("days", "file_id")).alias("traits"))
        .select(
            "account_name",
            F.array_distinct(F.array_compact(features)).alias("features"),
        )
    )


def _magnitude_bucket(value: Column) -> Column:
    return F.floor(F.log10(value) * 2)


def _classify_unseen(accounts: DataFrame, known_count: int) -> DataFrame:
    """Make leave-one-out predictions, scoring types by log prior plus each feature's log lift."""
    account_features = accounts.select(
        "account_name", "known_type", F.explode("features").alias("feature")
    )
    label = F.col("known_type").alias("label")
    label_counts = accounts.groupBy(label).agg(F.count("*").alias("accounts"))
    feature_counts = (
        account_features.groupBy("feature", label).count().join(label_counts, "label")
    )

    is_own_label = F.col("label").eqNullSafe(F.col("known_type")).cast("int")
    training_count = known_count - F.col("known_type").isNotNull().cast("int")
    log_lift = F.log1p(F.col("count") / (F.col("share") * _PRIOR_WEIGHT))
    # Sum as decimals so that row order cannot affect tie-breaking.
    score = F.sum(log_lift.cast("decimal(18,9)")) + F.log("share")
    return (
        account_features.join(feature_counts, "feature")
        .withColumn("count", F.col("count") - is_own_label)
        .filter(F.col("count") > 0)
        .withColumn("share", (F.col("accounts") - is_own_label) / training_count)
        .groupBy("account_name", "label", "share")
        .agg(score.alias("score"))
        .groupBy("account_name")
        .agg(F.max_by("label", F.struct("score", "label")).alias("predicted_type"))
    )
