"""Route performance reports.

Each report first pre-aggregates observations by route and hour or day, using Spark's map-side aggregation.
Windows and joins run only on those totals, so busy routes do not cause data skew.
"""
