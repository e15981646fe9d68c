"""Regression, forecasting, segmentation and topic models for the marketplace data."""
