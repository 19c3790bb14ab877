"""Deep-shallow suffix sorting.

Rows are first sorted to a shallow depth by multikey quicksort, eight bytes at a
time: each round splits all groups that still agree by their next eight bytes.
Rows that agree beyond that depth mostly agree for long, so comparing them byte by
byte is wasteful.  Each such group is ordered by a blind trie instead: it stores
only the places where rows differ, descends by those bytes alone, and reads a row
once to find where it leaves the trie.
"""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 48


class _Node:
    __slots__ = ("depth", "branches")

    def __init__(self, depth: int, branches: dict[int, _Node | list[int]]) -> None:
        self.depth, self.branches = depth, branches


def _agreement(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two rows of equal length."""
    difference = int.from_bytes(a) ^ int.from_bytes(b)
    return len(a) - (difference.bit_length() + 7) // 8


def blind_trie_order(rows: list[bytes]) -> list[int]:
    """The order of rows of equal length; equal rows keep their order."""
    root: _Node | list[int] = [0]
    for i in range(1, len(rows)):
        row, node = rows[i], root
        while isinstance(node, _Node):  # blind: any leaf on the way tells where the row leaves
            node = node.branches.get(row[node.depth]) or next(iter(node.branches.values()))
        known = rows[node[0]]
        if row == known:
            node.append(i)
            continue
        depth = _agreement(row, known)
        above, node = None, root
        while isinstance(node, _Node) and node.depth < depth:
            above, node = node, node.branches[row[node.depth]]
        if isinstance(node, _Node) and node.depth == depth:
            node.branches[row[depth]] = [i]
            continue
        split = _Node(depth, {row[depth]: [i], known[depth]: node})
        if above is None:
            root = split
        else:
            above.branches[row[above.depth]] = split
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Node):
            stack += [node.branches[b] for b in sorted(node.branches, reverse=True)]
        else:
            out += node
    return out


def deep_shallow_sort(rows: np.ndarray, shallow: int = SHALLOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and how many bytes each shares with the one before it."""
    n, width = rows.shape
    padded = np.zeros((n, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = rows
    letters = padded.view(">u8").astype(np.uint64)
    order, group = np.arange(n), np.zeros(n, np.int64)
    for k in range(min(-(-shallow // 8), letters.shape[1])):
        open_rows = np.flatnonzero(np.bincount(group, minlength=n)[group] > 1)
        if not len(open_rows):
            break
        values, own = letters[order[open_rows], k], group[open_rows]
        by = np.lexsort((values, own))
        order[open_rows] = order[open_rows][by]
        differs = np.ones(n, bool)
        differs[1:] = group[1:] != group[:-1]
        same = np.zeros(n, bool)
        same[open_rows[1:]] = (own[1:] == own[:-1]) & (values[by][1:] == values[by][:-1])
        differs |= ~same
        group = np.cumsum(differs) - 1
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, n))
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        members = order[start:start + size]
        order[start:start + size] = members[blind_trie_order([padded[m].tobytes() for m in members])]
    shared = np.zeros(n, np.int64)
    if n > 1:
        unequal = padded[order[1:]] != padded[order[:-1]]
        shared[1:] = np.where(unequal.any(axis=1), unequal.argmax(axis=1), width)
    return order, shared
