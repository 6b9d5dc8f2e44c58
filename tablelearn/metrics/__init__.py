"""Evaluation metrics. Each accepts ``by`` grouping keys so that one job can evaluate many models."""
