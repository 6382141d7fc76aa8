"""Sort strings by a deep-shallow scheme, as for a suffix array.

Multikey quicksort orders the strings to a shallow depth, one machine word at a
time, and looks again only at strings that are still tied. What then remains
tied has a long common prefix; each such group is ordered by a blind trie,
which keeps branching positions only and compares each string once.
"""

from __future__ import annotations

import numpy as np

WORD_BYTES = 8
SHALLOW_WORDS = 2


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """The positions of ``strings`` in lexical order; equal strings keep theirs.

    Inner nodes are (depth, children by byte), with -1 for a string that ends
    there; leaves are lists of equal strings. A new string first descends blindly,
    by branching bytes alone, then is compared with the leaf it has reached, and
    branches off where the two differ.
    """
    root: list | tuple = [0]
    for new in range(1, len(strings)):
        text = strings[new]
        node = root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(text[depth] if depth < len(text) else -1) or next(iter(children.values()))
        other = strings[node[0]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node.append(new)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            above = node[1], text[node[0]]
            node = above[0][above[1]]
        own = text[shared] if shared < len(text) else -1
        if isinstance(node, tuple) and node[0] == shared:
            node[1][own] = [new]
            continue
        branch = shared, {(other[shared] if shared < len(other) else -1): node, own: [new]}
        if above:
            above[0][above[1]] = branch
        else:
            root = branch
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            order.extend(node)
    return order


def multikey_quicksort(words: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of ``group`` (ascending already) and the columns of ``words``, and a number for equal rows.

    Every round parts each segment of rows in three by a pivot: less and greater
    ones are parted again by the same word, equal ones go on to the next. All
    segments are parted at once.
    """
    order = np.arange(len(words))
    segment = np.cumsum(np.diff(group, prepend=group[:1]) != 0)
    depth = np.zeros(len(words), dtype=np.int64)
    while True:
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        size = np.diff(first, append=len(order))
        open_ = (size > 1) & (depth[first] < words.shape[1])
        if not open_.any():
            return order, segment
        at = np.flatnonzero(np.repeat(open_, size))
        its_depth, value = depth[at], words[order[at], depth[at]]
        pivot = np.repeat(words[order[(first + size // 2)[open_]], depth[first[open_]]], size[open_])
        side = (value > pivot).astype(np.int64) - (value < pivot) + 1
        ranked = np.argsort(segment[at] * 3 + side, kind="stable")
        order[at], depth[at] = order[at[ranked]], (its_depth + (side == 1))[ranked]
        parted = segment * 3
        parted[at] += side[ranked]
        segment = np.cumsum(np.diff(parted, prepend=parted[:1]) != 0)


def deep_shallow_order(strings: list[bytes], group: np.ndarray) -> np.ndarray:
    """Positions in order of ``group`` (ascending already), then of the strings; these hold no zero bytes."""
    depth = WORD_BYTES * SHALLOW_WORDS
    words = np.array([s[:depth] for s in strings], dtype=f"S{depth}").view(">u8").astype(np.uint64).reshape(-1, SHALLOW_WORDS)
    order, tie = multikey_quicksort(words, group)
    first = np.flatnonzero(np.diff(tie, prepend=-1))
    size = np.diff(first, append=len(order))
    for at, n in zip(first[size > 1].tolist(), size[size > 1].tolist(), strict=True):
        members = order[at:at + n].copy()
        order[at:at + n] = members[blind_trie_order([strings[i] for i in members.tolist()])]
    return order


def prefix_lengths(strings: list[bytes], order: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each place in ``order``, the prefix shared with the string before; -1 at a group's start."""
    places = order.tolist()
    shared = np.fromiter((common_prefix(strings[a], strings[b]) for a, b in zip(places, places[1:], strict=False)),
                         np.int64, max(0, len(places) - 1))
    shared[group[order[1:]] != group[order[:-1]]] = -1
    return np.concatenate(([-1], shared))[:len(places)]
