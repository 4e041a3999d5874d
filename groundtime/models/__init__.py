"""Forecasting and prediction models trained on flight data."""
