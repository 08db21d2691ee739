"""Forecasts of the panel's target, from simple baselines to trained models."""
