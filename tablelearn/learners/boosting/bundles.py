"""Bundle features with few distinct bin combinations so they aggregate as a single feature."""

from typing import NamedTuple

import numpy as np

# With fewer rows per combination, unbundling the histogram costs more than bundling saves.
ROWS_PER_COMBINATION = 16


class FeatureBundle(NamedTuple):
    """Bundled ``features``, their distinct bin ``combinations``, and each row's ``code``."""

    features: np.ndarray
    combinations: np.ndarray
    code: np.ndarray


def build_feature_bundle(bins: np.ndarray) -> FeatureBundle | None:
    """Greedily bundle a block's lowest-cardinality features, or return None if under two fit."""
    bin_counts = bins.max(axis=1, initial=0).astype(int) + 1
    n_rows = bins.shape[1]
    max_combinations = n_rows // ROWS_PER_COMBINATION
    features = []
    codes = np.zeros(n_rows, int)
    n_combinations = 1
    for feature in np.argsort(bin_counts, kind="stable"):
        if n_combinations * bin_counts[feature] > n_rows:
            break
        joint_codes = codes * bin_counts[feature] + bins[feature]
        is_present = np.bincount(joint_codes) > 0
        if is_present.sum() > max_combinations:
            break
        features.append(feature)
        codes = (np.cumsum(is_present) - 1)[joint_codes]
        n_combinations = is_present.sum()
    if len(features) < 2:
        return None
    row_by_code = np.empty(n_combinations, int)
    row_by_code[codes] = np.arange(n_rows)
    downcast_codes = codes.astype(np.min_scalar_type(n_combinations))
    return FeatureBundle(
        np.array(features), bins[np.ix_(features, row_by_code)], downcast_codes
    )
