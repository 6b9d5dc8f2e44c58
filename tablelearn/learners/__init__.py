"""Learners, fitted models, and grid search for hyperparameter tuning."""
