"""Prediction, forecasting and estimation models trained on user and event data."""
