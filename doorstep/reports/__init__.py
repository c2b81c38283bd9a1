"""Datasets for the operations dashboard."""
