"""Evaluation of externally deployed classifiers from their prediction logs."""
