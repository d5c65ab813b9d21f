"""Prediction, recommendation and segmentation models, trained and applied on Spark."""
