"""An additive model of group means, for predicting from route and time alone."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tramline.functions.timekeys import is_weekend, service_date, service_hour
from tramline.sources.scratch import materialize

# From coarse to fine: the route effect, the network-wide time effect, and their interaction.
ROUTE_TIME_GROUPINGS = (
    ("route_id",),
    ("weekend", "local_hour"),
    ("route_id", "weekend", "local_hour"),
)


def time_of_week(event_time: Column, time_zone: str) -> dict[str, Column]:
    """Return the time keys of :data:`ROUTE_TIME_GROUPINGS`, in local time so that rush hours align across DST."""
    return {
        "weekend": is_weekend(service_date(event_time, time_zone)),
        "local_hour": service_hour(event_time, time_zone),
    }


@dataclass(frozen=True)
class LayeredMeans:
    """A global mean plus one correction table per grouping, fitted to the residuals of the preceding groupings.

    The tables are joined rather than collected to the driver, so the model scales to any number of routes.
    Null keys and keys not seen in training get no correction.
    """

    mean: float
    corrections: Sequence[DataFrame] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        groupings: Sequence[Sequence[str]],
        shrinkage: Sequence[float],
    ) -> "LayeredMeans":
        """Fit the groupings in order. Each grouping's ``shrinkage`` is a pseudo-count of rows with zero residual."""
        grouped = df.groupBy(
            *dict.fromkeys(key for grouping in groupings for key in grouping)
        )
        totals = materialize(
            grouped.agg(count("*").alias("rows"), F.sum(target).alias("total")), "cells"
        )
        model = cls(totals.agg(F.sum("total") / F.sum("rows")).first()[0] or 0.0)
        for grouping, pseudo_count in zip(groupings, shrinkage, strict=True):
            correction = expr("sum(total - rows * prediction)") / (
                F.sum("rows") + pseudo_count
            )
            table = (
                model.predict(totals)
                .groupBy(*grouping)
                .agg(correction.alias("correction"))
            )
            model = cls(
                model.mean, [*model.corrections, materialize(table, "corrections")]
            )
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``prediction`` column."""
        df = df.withColumn("prediction", lit(self.mean))
        for table in self.corrections:
            df = (
                df.join(table, table.columns[:-1], "left")
                .withColumn("prediction", expr("prediction + coalesce(correction, 0)"))
                .drop("correction")
            )
        return df
