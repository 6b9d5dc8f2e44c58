"""Slow, simple reference implementations used to verify the Spark learners and metrics."""

import math
from dataclasses import dataclass

import numpy as np


def auc(is_positive, scores) -> float:
    """Compute ROC-AUC by brute force as the fraction of concordant (positive, negative) pairs."""
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores)
    positives = scores[is_positive]
    negatives = scores[~is_positive]
    concordant = sum(
        (score > negatives).sum() + (score == negatives).sum() / 2
        for score in positives
    )
    return concordant / (len(positives) * len(negatives))


def weighted_auc(labels, proba) -> float:
    """Compute one-vs-rest ROC-AUC, weighted by class size."""
    classes, counts = np.unique(labels, return_counts=True)
    return np.average(
        [auc(labels == label, proba[:, label]) for label in classes], weights=counts
    )


def rmse(y_true, y_pred) -> float:
    return math.sqrt(np.mean((np.asarray(y_true) - np.asarray(y_pred)) ** 2))


def standardise(features: np.ndarray, reference: np.ndarray) -> np.ndarray:
    is_constant = reference.min(axis=0) == reference.max(axis=0)
    return (features - reference.mean(axis=0)) / np.where(
        is_constant, 1, reference.std(axis=0)
    )


def stratified_folds(labels: np.ndarray) -> np.ndarray:
    """Assign each row to one of five stratified folds. Rows must already be ordered."""
    sorted_labels = np.sort(labels)
    folds = np.empty(len(labels), int)
    for label in np.unique(labels):
        folds[labels == label] = np.sort(np.flatnonzero(sorted_labels == label) % 5)
    return folds


def find_nearest_neighbors(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each query's k nearest points; ties go to the lower index."""
    indices, distances = [], []
    for query in queries:
        squared_distances = ((points - query) ** 2).sum(axis=1)
        indices.append(squared_distances.round(9).argsort(kind="stable")[:k].copy())
        distances.append(np.sqrt(squared_distances[indices[-1]]))
    return np.array(indices), np.array(distances)


def majority_vote(labels: np.ndarray) -> np.ndarray:
    """Return the most frequent label in each row; ties go to the smaller label."""
    classes = np.unique(labels)
    return classes[(labels[:, :, None] == classes).sum(axis=1).argmax(axis=1)]


def fit_logistic_regression(
    features: np.ndarray, is_positive: np.ndarray, c: float
) -> np.ndarray:
    """Fit with undamped Newton steps and return the weights followed by the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.ones(features.shape[1]), 0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ coefficients))
        hessian = c * (design.T * p * (1 - p)) @ design + np.diag(penalty)
        coefficients -= np.linalg.solve(
            hessian, c * design.T @ (p - is_positive) + penalty * coefficients
        )
    return coefficients


def logistic_proba(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-features @ coefficients[:-1] - coefficients[-1]))


def impurity(weights: np.ndarray, criterion: str = "gini") -> float:
    probs = weights[weights > 0] / weights.sum()
    return (
        1 - (probs**2).sum() if criterion == "gini" else -(probs * np.log2(probs)).sum()
    )


def find_best_split(features: np.ndarray, cost_fn) -> tuple[int, float] | None:
    """Return the feature and midpoint threshold that minimise ``cost_fn``, if any split is valid.

    ``cost_fn`` takes the mask of rows in the left child and returns None to reject the split.
    """
    candidates = []
    for feature, column in enumerate(features.T):
        distinct = np.unique(column)
        for threshold in (distinct[:-1] + distinct[1:]) / 2:
            candidates.append((cost_fn(column <= threshold), feature, threshold))
    candidates = [split for split in candidates if split[0] is not None]
    if not candidates:
        return None
    min_cost = min(candidates)[0]
    return next(
        split[1:]
        for split in candidates
        if split[0] <= min_cost + 1e-12 * max(1, abs(min_cost))
    )


@dataclass
class Node:
    """A node in a binary classification tree."""

    weights: np.ndarray
    split: tuple[int, float] | None = None
    children: tuple["Node", ...] = ()

    def walk(self, node_id: int = 1):
        yield node_id, self
        for side, child in enumerate(self.children):
            yield from child.walk(2 * node_id + side)

    def share(self, row: np.ndarray) -> float:
        if not self.children:
            return self.weights[1] / self.weights.sum()
        return self.children[int(row[self.split[0]] > self.split[1])].share(row)

    def pruned(
        self, alpha: float, criterion: str, n_samples: float | None = None
    ) -> tuple["Node", float]:
        n_samples = n_samples or self.weights.sum()
        leaf_cost = (
            self.weights.sum() / n_samples * impurity(self.weights, criterion) + alpha
        )
        if self.children:
            children, costs = zip(
                *(child.pruned(alpha, criterion, n_samples) for child in self.children)
            )
            if alpha == 0 or sum(costs) < leaf_cost - 1e-12:
                return Node(self.weights, self.split, children), sum(costs)
        return Node(self.weights), leaf_cost


def tree(
    features,
    labels,
    criterion,
    max_depth,
    min_samples_split,
    min_samples_leaf,
    select_features=None,
    node_id=1,
) -> Node:
    """Fit a binary classification tree.

    ``select_features`` takes a node ID and a mask of the features that vary in that node, and
    returns a mask of the features it may split on.
    """

    def split_cost(left):
        child_counts = [
            np.bincount(labels[mask], minlength=2) for mask in (left, ~left)
        ]
        if min(counts.sum() for counts in child_counts) >= min_samples_leaf:
            return sum(
                counts.sum() * impurity(counts, criterion) for counts in child_counts
            ) / len(labels)

    node = Node(np.bincount(labels, minlength=2))
    if max_depth and len(labels) >= min_samples_split and node.weights.all():
        feature_mask = (
            select_features(node_id, np.ptp(features, axis=0) > 0)
            if select_features
            else 1
        )
        node.split = find_best_split(features * feature_mask, split_cost)
    if node.split:
        left = features[:, node.split[0]] <= node.split[1]
        params = (
            criterion,
            max_depth - 1,
            min_samples_split,
            min_samples_leaf,
            select_features,
        )
        child_masks = enumerate((left, ~left), 2 * node_id)
        node.children = tuple(
            tree(features[mask], labels[mask], *params, child_id)
            for child_id, mask in child_masks
        )
    return node


def fit_samme(
    features: np.ndarray, labels: np.ndarray, n_rounds: int, learning_rate: float
) -> list[tuple]:
    """Fit SAMME and return (feature, threshold, left class, right class, error, alpha) per round."""
    n_classes, weights, stumps = labels.max() + 1, np.ones(len(labels)), []

    def sum_class_weights(left):
        return [
            np.bincount(labels, weights * mask, n_classes) for mask in (left, ~left)
        ]

    for _ in range(n_rounds):
        weights /= weights.sum()
        split = find_best_split(
            features,
            lambda left: sum(w.sum() * impurity(w) for w in sum_class_weights(left)),
        )
        left = features[:, split[0]] <= split[1]
        leaf_classes = [
            class_weights.argmax() for class_weights in sum_class_weights(left)
        ]
        misclassified = np.where(left, *leaf_classes) != labels
        error = weights[misclassified].sum()
        alpha = learning_rate * (
            math.log((1 - error) / error) + math.log(n_classes - 1)
        )
        stumps.append((*split, *leaf_classes, error, alpha))
        weights[misclassified] *= math.exp(alpha)
    return stumps


def compute_leaf_values(
    features, residuals, cover, hessian, l2_penalty: float, max_depth: int
) -> np.ndarray:
    """Fit one regression tree by exhaustive split search and return each row's leaf value."""

    def node_score(mask):
        return residuals[mask].sum() ** 2 / (cover[mask].sum() + l2_penalty)

    def split_cost(left):
        gain = node_score(left) + node_score(~left) - node_score(slice(None))
        if min(cover[left].sum(), cover[~left].sum()) >= 1 and gain > 1e-9:
            return -gain

    leaf_values = np.full(
        len(residuals), residuals.sum() / (hessian.sum() + l2_penalty)
    )
    split = find_best_split(features, split_cost) if max_depth else None
    if split:
        left = features[:, split[0]] <= split[1]
        for mask in (left, ~left):
            child_arrays = (
                array[mask] for array in (features, residuals, cover, hessian)
            )
            leaf_values[mask] = compute_leaf_values(
                *child_arrays, l2_penalty, max_depth - 1
            )
    return leaf_values


def softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)


def newton_regression(
    features, target, n_rounds: int, learning_rate: float, max_depth: int
) -> np.ndarray:
    predicted = np.full(len(target), target.mean())
    ones = np.ones(len(target))
    for _ in range(n_rounds):
        predicted += learning_rate * compute_leaf_values(
            features, target - predicted, ones, ones, 1, max_depth
        )
    return predicted


def softmax_boosting(
    features, labels, n_rounds: int, learning_rate: float, max_depth: int, newton: bool
):
    """Return training probabilities from second-order boosting if ``newton``, else Friedman's."""
    one_hot = np.eye(labels.max() + 1)[labels]
    n, k = one_hot.shape
    scores = np.zeros((n, k)) + (0 if newton else np.log(one_hot.mean(axis=0)))
    for _ in range(n_rounds):
        for label, p in enumerate(softmax(scores).T):
            residuals = one_hot[:, label] - p
            hessian = p * (1 - p)
            if newton:
                leaf_values = compute_leaf_values(
                    features, residuals, 2 * hessian, 2 * hessian, 1, max_depth
                )
            else:
                leaf_values = (
                    (k - 1)
                    / k
                    * compute_leaf_values(
                        features, residuals, np.ones(n), hessian, 0, max_depth
                    )
                )
            scores[:, label] += learning_rate * leaf_values
    return softmax(scores)
