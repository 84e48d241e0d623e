"""Baseline models for the prediction tasks, with training and inference on Spark."""
