"""Predict which vehicles are about to become severely late, using logistic regression on their recent delays."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    first,
    floor,
    timestamp_seconds,
    when,
)

from tramline.functions.delay import DEFAULT_DELAY_RULES
from tramline.functions.readings import clamp
from tramline.functions.timekeys import epoch_second
from tramline.operators.sequences import (
    with_time_window_columns,
    deduplicate_vehicle_points,
)
from tramline.operators.telemetry import filter_timed_observations
from tramline.sources.scratch import materialize

_FEATURES = ("level", "brink", "trend", "relapse", "tracked")
# Two synthetic examples act as a weak prior: a negative far below the severe delay threshold and a positive right
# at it. They keep the fit well-defined when the training data is empty or has only one class.
_PRIOR = "VALUES (array(-40L, -12, 0, 0, 0), 0, 1L), (array(0L, 0, 0, 0, 0), 1, 1L)"


def early_warnings(
    telemetry: DataFrame, split_date: date, horizon: int = 900
) -> DataFrame:
    """Score each non-severe report from ``split_date`` on with the ``risk`` of an upcoming severe delay.

    ``turned_severe`` is the actual outcome within ``horizon`` seconds. To avoid leakage, the model trains only on
    reports whose entire horizon precedes the split date, and each score uses no data later than its report.
    """
    split_ts = epoch_second(split_date)
    timestamp = col("timestamp")
    train_examples = _build_examples(
        telemetry.where(timestamp < split_ts), horizon
    ).where(timestamp < split_ts - horizon)
    scoring_examples = _build_examples(
        telemetry.where(timestamp >= split_ts - horizon), horizon
    ).where(timestamp >= split_ts)
    return scoring_examples.select(
        "vehicle_id",
        timestamp_seconds(timestamp).alias("event_time"),
        "delay_seconds",
        "turned_severe",
        _fit_risk_model(train_examples).alias("risk"),
    )


def _build_examples(telemetry: DataFrame, horizon: int) -> DataFrame:
    """Build labels and integer-binned features for the reports that are not severely late."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        timestamp = col("timestamp")
        lookback = window.rangeBetween(-horizon, 0)
        return {
            "until_severe": expr("lead(severe_second) IGNORE NULLS").over(window)
            - timestamp,
            "since_severe": timestamp - F.max("severe_second").over(window),
            "first_delay": first("delay_seconds").over(lookback),
            "first_second": first("timestamp").over(lookback),
        }

    points = deduplicate_vehicle_points(
        filter_timed_observations(telemetry, "vehicle_id", "delay_seconds"),
        "delay_seconds",
    )
    flagged_points = points.withColumn(
        "severe_second", when(DEFAULT_DELAY_RULES.is_severe(), col("timestamp"))
    )
    delay = col("delay_seconds").cast("bigint")
    excess_delay = delay - DEFAULT_DELAY_RULES.severe_seconds
    features = {
        "level": clamp(excess_delay, -400, 0) / 10,
        "brink": clamp(excess_delay, -120, 0) / 10,
        "trend": clamp(delay - col("first_delay"), -160, 160) / 20,
        "relapse": when(col("since_severe") <= horizon, 1).otherwise(0),
        # The longer a vehicle has been reporting, the less of its run remains in which to accumulate delay.
        "tracked": (col("timestamp") - col("first_second")) / (horizon / 6),
    }
    return (
        with_time_window_columns(
            flagged_points,
            ["vehicle_id"],
            build_window_columns,
            before=horizon,
            after=horizon,
        )
        .where(~DEFAULT_DELAY_RULES.is_severe())
        .withColumns({name: floor(value) for name, value in features.items()})
        .withColumn("turned_severe", (col("until_severe") <= horizon).eqNullSafe(True))
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Training uses distinct feature combinations weighted by count: some thousands of rows regardless of input size.
    """
    counts = (
        examples.groupBy(*_FEATURES, "turned_severe")
        .count()
        .select(
            array(*_FEATURES).alias("steps"),
            expr("int(turned_severe) AS label"),
            "count",
        )
    )
    training_df = materialize(
        counts.union(examples.sparkSession.sql(_PRIOR)).hint("rebalance"), "training"
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5)
    model = regression.fit(
        training_df.withColumn("features", array_to_vector(col("steps")))
    )
    terms = (
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))
