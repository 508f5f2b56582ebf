"""Forecasting, prediction and planning models trained on the report archive.

A predictor's parameters are count tables, so `fit` is an aggregation and `predict` is a join.
Each has a helper that fits it on the archive up to a cutoff day and applies it to the later data.
"""
