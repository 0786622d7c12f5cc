"""Predictors of incident causes, durations and failures, trained on run history."""
