"""Forecasting, prediction and pattern mining models trained on historical cases."""
