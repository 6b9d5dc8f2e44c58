"""An AVL tree of bins, ordered by remaining capacity. ``None`` is the empty tree."""

from __future__ import annotations

from typing import NamedTuple


class Bin(NamedTuple):
    """A shard and its remaining capacity."""

    room: int
    shard: int


class Node(NamedTuple):
    """An AVL tree node. Its subtrees differ in height by at most one."""

    left: Node | None
    bin: Bin
    right: Node | None
    height: int


def insert(tree: Node | None, new_bin: Bin) -> Node:
    """Return a new tree with ``new_bin`` inserted."""
    if tree is None:
        return _make_node(None, new_bin, None)
    if new_bin < tree.bin:
        return _rebalance(insert(tree.left, new_bin), tree.bin, tree.right)
    return _rebalance(tree.left, tree.bin, insert(tree.right, new_bin))


def pop_best_fit(tree: Node | None, size: int) -> tuple[Bin | None, Node | None]:
    """Return the bin with the least free space that fits ``size``, if any, and the tree without it."""
    if tree is None:
        return None, None
    if tree.bin.room < size:
        best_bin, right = pop_best_fit(tree.right, size)
        return best_bin, _rebalance(tree.left, tree.bin, right)
    best_bin, left = pop_best_fit(tree.left, size)
    if best_bin is not None:
        return best_bin, _rebalance(left, tree.bin, tree.right)
    successor, right = pop_best_fit(tree.right, size)
    return tree.bin, left if successor is None else _rebalance(left, successor, right)


def _height(tree: Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: Node | None, value: Bin, right: Node | None) -> Node:
    return Node(left, value, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: Node | None, value: Bin, right: Node | None) -> Node:
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _rotate_left(left)
        return _rotate_right(_make_node(left, value, right))
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _rotate_right(right)
        return _rotate_left(_make_node(left, value, right))
    return _make_node(left, value, right)


def _rotate_left(tree: Node) -> Node:
    return _make_node(
        _make_node(tree.left, tree.bin, tree.right.left),
        tree.right.bin,
        tree.right.right,
    )


def _rotate_right(tree: Node) -> Node:
    return _make_node(
        tree.left.left, tree.left.bin, _make_node(tree.left.right, tree.bin, tree.right)
    )
