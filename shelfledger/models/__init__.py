"""Forecasts and fitted models. Training uses aggregations, so training data is never collected to the driver."""
