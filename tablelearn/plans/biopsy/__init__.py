"""Tumour diagnosis from biopsy scores using logistic regression."""
