"""Prediction, forecasting and segmentation models trained on the silver tables."""
