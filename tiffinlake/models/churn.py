"""Predict driver churn after the first month and rank the working conditions associated with it."""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    stddev_pop,
    struct,
    to_date,
    when,
)

from tiffinlake.functions.measures import null_to_zero, safe_divide
from tiffinlake.functions.text import trim_to_null
from tiffinlake.operators.dispatch import deduplicate_offers
from tiffinlake.operators.drivers import is_in_first_month
from tiffinlake.session import checkpoint

# Regularize because there are few drivers per coefficient and the features are correlated.
_REG_PARAM = 0.05

_FEATURE_EXPRESSIONS = {
    "days_worked": "active_days",
    "last_day_worked": "coalesce(last_active_day, -1)",
    "log_offers": "log1p(offers)",
    "accepted_share": "(accepted_offers + 1) / (offers + 2)",
    "log_pay": "log1p(greatest(pay + bonus, 0))",
    "pay_per_payout": "coalesce(try_divide(pay + bonus, payouts), 0)",
}

FactorKey = tuple[str, str]
_FACTOR_KEY_COLUMNS = ["factor_group", "factor"]
_NEVER_WORKED_FACTOR = ("workload", "never_worked")


def _with_first_month_sums(
    drivers: DataFrame, activity: DataFrame, timestamp_col: str, **measures: Column
) -> DataFrame:
    """Add each measure's sum over the driver's first month of `activity`, defaulting to 0."""
    daily_totals = activity.groupBy(
        "driver_id", to_date(timestamp_col).alias("day")
    ).agg(
        *(F.sum(value.cast("double")).alias(name) for name, value in measures.items())
    )
    sums = [
        null_to_zero(F.sum(when(is_in_first_month("day"), col(name)))).alias(name)
        for name in measures
    ]
    return (
        drivers.join(daily_totals, "driver_id", "left")
        .groupBy(*drivers.columns)
        .agg(*sums)
    )


def build_first_month_features(
    outcomes: DataFrame, attempts: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Add each driver's first-month offer and pay totals to the output of `compute_first_month_outcomes`."""
    with_offers = _with_first_month_sums(
        outcomes,
        deduplicate_offers(attempts),
        "assigned_ts",
        offers=lit(1),
        accepted_offers=col("accepted_ts").isNotNull(),
    )
    return _with_first_month_sums(
        with_offers,
        payouts.distinct(),
        "paid_at",
        payouts=lit(1),
        pay=col("driver_payout_amount"),
        bonus=col("driver_surge_bonus_amount"),
    )


def _with_label(drivers: DataFrame) -> DataFrame:
    return drivers.withColumn("label", col("churned").cast("double"))


def fit_churn_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `churned` on `build_first_month_features` output. If empty, the model predicts 0.5."""
    if features.isEmpty():
        uniform_prior = SQLTransformer(
            statement="SELECT *, 0.5 AS stays, 0.5 AS quits FROM __THIS__"
        )
        return PipelineModel(
            [
                uniform_prior,
                VectorAssembler(inputCols=["stays", "quits"], outputCol="probability"),
            ]
        )
    feature_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in _FEATURE_EXPRESSIONS.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"),
        LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(_with_label(features))


def predict_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `churn_probability` to the output of `build_first_month_features`."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(features).select(
        *features.columns, probability.alias("churn_probability")
    )


def churn_factors(features: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Rank first-month factors by the strength of their association with churn, controlling for the others.

    A single logistic regression is fitted on all factors and vehicle types, standardized so that coefficients are
    comparable. `odds_ratio` is the multiplier on churn odds per standard deviation of a factor; above 1, higher
    values mean more churn. Missing values are imputed with the mean. These are associations, not causal effects.

    Workload is measured only up to a driver's last active day, since total days worked would leak the label.
    Drivers who never worked had no exposure to the factors. Their share is reported last, with a null `odds_ratio`.
    """
    wait_minutes = col("wait_until_ready_minutes")
    has_worked = col("active_days") > 0
    all_drivers = _with_first_month_sums(
        features,
        staged_orders,
        "created_at",
        waits=wait_minutes.isNotNull(),
        minutes_waited=wait_minutes,
    )
    vehicle = coalesce(lower(trim_to_null("vehicle_type")), lit("unknown"))
    all_drivers = checkpoint(all_drivers.withColumn("vehicle", vehicle))
    active_drivers = all_drivers.filter(has_worked)
    factors = {
        ("pay", "pay_per_order"): safe_divide("pay", "payouts"),
        ("pay", "surge_bonus_per_order"): safe_divide("bonus", "payouts"),
        ("waiting", "minutes_waited_per_pickup"): safe_divide(
            "minutes_waited", "waits"
        ),
        ("workload", "share_of_days_worked"): safe_divide(
            col("active_days") - 1, "last_active_day"
        ),
        ("workload", "offers_per_active_day"): safe_divide("offers", "active_days"),
        ("workload", "share_of_offers_accepted"): safe_divide(
            "accepted_offers", "offers"
        ),
    }
    coefficients = _fit_standardized_coefficients(active_drivers, factors)
    ranked_keys = sorted(coefficients, key=lambda key: -abs(coefficients[key]))
    ranking = {
        "effect_rank": pa.array(range(1, len(ranked_keys) + 2), pa.int32()),
        **dict(zip(_FACTOR_KEY_COLUMNS, zip(*ranked_keys, _NEVER_WORKED_FACTOR))),
        "odds_ratio": [*(math.exp(coefficients[key]) for key in ranked_keys), None],
    }
    summaries = _summarize_factors(active_drivers, factors).union(
        _summarize_factors(
            all_drivers, {_NEVER_WORKED_FACTOR: (~has_worked).cast("double")}
        )
    )
    summaries = summaries.union(_summarize_vehicles(active_drivers))
    ranked_summaries = features.sparkSession.createDataFrame(pa.table(ranking)).join(
        summaries, _FACTOR_KEY_COLUMNS
    )
    return ranked_summaries.select(*ranking, *summaries.columns[2:])


def _summarize_factors(
    drivers: DataFrame, factors: Mapping[FactorKey, Column]
) -> DataFrame:
    """Return each factor's mean for churned and retained drivers."""
    summaries = [
        struct(
            *(
                lit(part).alias(column)
                for column, part in zip(_FACTOR_KEY_COLUMNS, key)
            ),
            avg(when(col("churned"), value)).alias("avg_churned"),
            avg(when(~col("churned"), value)).alias("avg_retained"),
            count(value).alias("measured_drivers"),
        )
        for key, value in factors.items()
    ]
    return drivers.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def _summarize_vehicles(drivers: DataFrame) -> DataFrame:
    """Return each vehicle type's share of churned and retained drivers, in the column order of `_summarize_factors`."""
    counts = [
        count_if("churned").alias("leavers"),
        count_if(~col("churned")).alias("stayers"),
    ]
    churned_count, retained_count = drivers.agg(*counts).first()
    shares = [
        safe_divide("leavers", lit(churned_count)),
        safe_divide("stayers", lit(retained_count)),
    ]
    vehicle_counts = drivers.groupBy("vehicle").agg(*counts)
    return vehicle_counts.select(
        lit("vehicle"), "vehicle", *shares, lit(churned_count + retained_count)
    )


def _fit_standardized_coefficients(
    drivers: DataFrame, factors: Mapping[FactorKey, Column]
) -> dict[FactorKey, float]:
    """Return the logistic regression coefficient of each factor and vehicle type; all 0 unless both classes occur."""
    moments = [
        struct(avg(value).alias("mean"), stddev_pop(value).alias("spread"))
        for value in factors.values()
    ]
    class_count, *factor_stats = drivers.agg(
        count_distinct("churned"), *moments
    ).first()
    indexer = StringIndexer(
        inputCol="vehicle", outputCol="vehicle_number", handleInvalid="keep"
    ).fit(drivers)
    factor_keys = [*factors, *(("vehicle", vehicle) for vehicle in indexer.labels)]
    if class_count < 2:
        return dict.fromkeys(factor_keys, 0.0)

    factors_with_stats = zip(factors.values(), factor_stats)
    z_scores = [
        null_to_zero(safe_divide(value - lit(mean), lit(stddev)))
        for value, (mean, stddev) in factors_with_stats
    ]
    stages = [
        indexer,
        OneHotEncoder(inputCol="vehicle_number", outputCol="vehicle_flags"),
        StandardScaler(inputCol="vehicle_flags", outputCol="vehicle_scores"),
        VectorAssembler(inputCols=["scores", "vehicle_scores"], outputCol="features"),
        LogisticRegression(regParam=_REG_PARAM, standardization=False),
    ]
    model = Pipeline(stages=stages).fit(
        _with_label(drivers).withColumn("scores", array_to_vector(array(*z_scores)))
    )
    return dict(
        zip(factor_keys, model.stages[-1].coefficients.toArray().tolist(), strict=True)
    )
