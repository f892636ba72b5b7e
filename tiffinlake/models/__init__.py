"""Prediction and recommendation models built on warehouse data."""
