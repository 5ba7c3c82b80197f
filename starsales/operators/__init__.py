"""Operators: reports, statistics, modelling and data-quality checks."""
