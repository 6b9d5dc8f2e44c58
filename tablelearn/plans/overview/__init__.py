"""Exploratory profiling across all training tables."""
