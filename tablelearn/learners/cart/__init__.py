"""Decision tree and random forest classifiers with exact splits and cost-complexity pruning."""

from tablelearn.learners.cart.learners import DecisionTree, ForestModel, RandomForest

__all__ = ["DecisionTree", "ForestModel", "RandomForest"]
