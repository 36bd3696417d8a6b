"""Forecasting models: a weekday-mean baseline and gradient-boosted trees."""
