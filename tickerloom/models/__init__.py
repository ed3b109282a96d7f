"""Closing price prediction: feature sets, regressors, validation, multi-step forecasts and model explanations."""
