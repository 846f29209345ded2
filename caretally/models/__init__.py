"""Modelling jobs: risk scoring, forecasting, doctor segmentation and record linkage."""
