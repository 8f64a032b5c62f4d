"""Delay classification rules.

The live stream, the fact table and the rollup each use a different rule, and dashboards depend on all
three. With the default thresholds they differ as follows:

=========  ========  ========  ==========  =======  ======
delay      live      fact      is_delayed  on time  severe
=========  ========  ========  ==========  =======  ======
null       ON_TIME   EARLY     0           0        0
below 0    ON_TIME   EARLY     0           1        0
0 to 59    ON_TIME   ON_TIME   0           1        0
60         ON_TIME   MINOR     1           1        0
61 to 299  MINOR     MINOR     1           0        0
300        MINOR     SEVERE    1           0        0
above 300  SEVERE    SEVERE    1           0        1
=========  ========  ========  ==========  =======  ======
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


@dataclass(frozen=True)
class DelayRules:
    """Delay classification rules for a pair of thresholds. Each method takes the name of the delay column."""

    minor_seconds: int = 60
    severe_seconds: int = 300

    def __post_init__(self) -> None:
        if not 0 <= self.minor_seconds <= self.severe_seconds:
            raise ValueError(
                f"thresholds must satisfy 0 <= minor <= severe, got {self}"
            )

    def is_on_time(self, delay_col: str = "delay_seconds") -> Column:
        """Return true if the delay is at most the minor threshold, including early running; null if it is null."""
        return col(delay_col) <= self.minor_seconds

    def is_severe(self, delay_col: str = "delay_seconds") -> Column:
        """Return true if the delay exceeds the severe threshold; null if it is null."""
        return col(delay_col) > self.severe_seconds

    def on_time_flag(self, delay_col: str = "delay_seconds") -> Column:
        return _to_int_flag(self.is_on_time(delay_col))

    def severe_flag(self, delay_col: str = "delay_seconds") -> Column:
        return _to_int_flag(self.is_severe(delay_col))

    def delayed_flag(self, delay_col: str = "delay_seconds") -> Column:
        """Return the fact table's ``is_delayed``: 1 at or above the minor threshold, so not the inverse of on time."""
        return _to_int_flag(col(delay_col) >= self.minor_seconds)

    def live_status(self, delay_col: str = "delay_seconds") -> Column:
        """Return the live stream's status label. Each bucket starts one second above its threshold."""
        return _bucketize_delay(
            delay_col,
            "ON_TIME",
            MINOR=self.minor_seconds + 1,
            SEVERE=self.severe_seconds + 1,
        )

    def fact_status(self, delay_col: str = "delay_seconds") -> Column:
        """Return the fact table's status label. Each bucket starts at its threshold."""
        return _bucketize_delay(
            delay_col,
            "EARLY",
            ON_TIME=0,
            MINOR=self.minor_seconds,
            SEVERE=self.severe_seconds,
        )


DEFAULT_DELAY_RULES = DelayRules()


def _to_int_flag(condition: Column) -> Column:
    return condition.eqNullSafe(True).cast("int")


def _bucketize_delay(delay_col: str, default_label: str, **lower_bounds: int) -> Column:
    """Label a delay using ascending, inclusive lower bounds. Nulls and values below all bounds get ``default_label``."""
    label = lit(default_label)
    for name, lower_bound in lower_bounds.items():
        label = when(col(delay_col) >= lower_bound, name).otherwise(label)
    return label
