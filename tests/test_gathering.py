"""Tests for chained transformations that share a single shuffle."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tramline.operators.gathering import apply_per_key


def running_counts(rows):
    counts_df = rows.groupBy("key", "step").count()
    return counts_df.withColumn(
        "so_far", F.sum("count").over(Window.partitionBy("key").orderBy("step"))
    )


@pytest.mark.parametrize(("rows_per_task", "shuffles"), [(10_000, 1), (500, 3)])
def test_apply_per_key_shuffles_once_unless_a_key_is_skewed(
    spark, rows_per_task, shuffles
):
    input_df = spark.range(3000).selectExpr(
        "if(id < 2000, NULL, id % 50) AS key", "id % 7 AS step"
    )
    result_df = apply_per_key(input_df, ["key"], running_counts, rows_per_task)
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == shuffles
    )
    assert sorted(result_df.collect(), key=str) == sorted(
        running_counts(input_df).collect(), key=str
    )
