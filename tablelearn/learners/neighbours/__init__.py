"""Exact nearest-neighbour search without an all-pairs comparison, and a k-NN classifier."""

__all__ = []
