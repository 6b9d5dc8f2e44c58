"""Flower species classification from four measurements, using k-nearest neighbours."""
