"""Baseline, trend and prediction models fitted to the request log and the metric series."""
