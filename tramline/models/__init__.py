"""Explanatory and predictive models. Each is fitted on aggregates, so training cost barely grows with row count."""
