"""Verification of a tile's candidate pairs by exact Jaccard similarity, within a single task."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tablelearn.llm.near_duplicates.minhash import Similarity
from tablelearn.llm.ragged import RaggedArray

VERIFIED_SCHEMA = "node long, root long, linked_documents long"

# N-grams per chunk of the indicator matrices whose product gives the intersection sizes.
_CHUNK_SIZE = 4096


def verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Link similar texts between the tile's first and second cells, which may be the same cell.

    Individual pairs are not emitted. The result has one row per linked text, with the number of
    documents it is linked to in this tile and the minimum node of its local connected component.
    """
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    cells = tile["cell"].to_numpy()
    left, right = (
        np.flatnonzero(cells == tile[side][0].as_py()) for side in ("first", "second")
    )
    is_candidate = (bands[left, None] == bands[None, right]).any(axis=2) & (
        left[:, None] != right
    )
    left, right, is_candidate = _drop_unpaired_texts(left, right, is_candidate)

    candidate_rows = np.union1d(left, right)
    ngrams = similarity.ngrams(tile["text"].take(candidate_rows).combine_chunks())
    intersection, union = _compute_intersection_and_union(
        ngrams, candidate_rows.searchsorted(left), candidate_rows.searchsorted(right)
    )
    left, right, links = _drop_unpaired_texts(
        left, right, is_candidate & similarity.is_reached(intersection, union)
    )

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left], link_counts[right] = links @ copies[right], copies[left] @ links
    src, dst = np.nonzero(links)
    roots = _find_component_roots(nodes, left[src], right[dst])
    linked_rows = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes[linked_rows],
            "root": roots[linked_rows],
            "linked_documents": link_counts[linked_rows],
        }
    )


def _drop_unpaired_texts(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return left[row_mask], right[column_mask], pair_mask[row_mask][:, column_mask]


def _compute_intersection_and_union(
    ngrams: RaggedArray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram intersection and union sizes for every pair of left and right texts."""
    num_texts = max(len(ngrams), 1)
    keys = np.sort(pd.factorize(ngrams.values)[0] * num_texts + ngrams.row_of_value)
    ngram_ids, text_ids = np.divmod(keys[np.diff(keys, prepend=-1) > 0], num_texts)
    set_sizes = np.bincount(text_ids, minlength=num_texts)

    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    text_ids = text_ids[is_shared]
    column_ids = np.cumsum(np.diff(ngram_ids[is_shared], prepend=-1) > 0) - 1
    intersection = np.zeros((len(left), len(right)))
    for start in range(0, column_ids.max(initial=-1) + 1, _CHUNK_SIZE):
        chunk = slice(*column_ids.searchsorted([start, start + _CHUNK_SIZE]))
        indicator = np.zeros((num_texts, column_ids[chunk][-1] - start + 1), np.float32)
        indicator[text_ids[chunk], column_ids[chunk] - start] = 1
        intersection += indicator[left] @ indicator[right].T
    return intersection, set_sizes[left, None] + set_sizes[right] - intersection


def _find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component. Edges are indices into ``nodes``."""
    labels = nodes.copy()
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels
