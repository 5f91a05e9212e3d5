"""Deep-shallow sorting of byte strings with long common beginnings.

Multikey quicksort compares one byte at a time and stops at a shallow depth. Strings
that still agree there go into a blind trie, which keeps only the positions where they
branch: a new string walks down by its branching bytes alone and is then compared once
with the string it reaches.
"""

from __future__ import annotations

from os.path import commonprefix

SHALLOW = 8


def sort_suffixes(strings: list[bytes], depth: int = 0) -> tuple[list[int], list[int]]:
    """The order of the strings, which agree in their first ``depth`` bytes, and for each
    but the first in order, how many bytes it shares with the one before it."""
    order: list[int] = []
    todo = [(list(range(len(strings))), depth)]
    while todo:
        some, at = todo.pop()
        if len(some) < 2:
            order += some
        elif at >= depth + SHALLOW:
            order += _trie_order(strings, some)
        else:
            pivot = strings[some[len(some) // 2]][at:at + 1]
            parts: tuple[list[int], ...] = ([], [], [])
            for i in some:
                byte = strings[i][at:at + 1]
                parts[0 if byte < pivot else 1 if byte == pivot else 2].append(i)
            less, same, more = parts
            todo += [(more, at), (same, at + 1 if pivot else depth + SHALLOW), (less, at)]
    return order, [shared(strings[a], strings[b]) for a, b in zip(order, order[1:])]


def shared(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from their start."""
    return len(a) if a == b else len(commonprefix((a, b)))


def _trie_order(strings: list[bytes], some: list[int]) -> list[int]:
    """Insert the strings into a blind trie and read it in order. A node is a leaf (a
    list of equal strings) or a pair of its branching position and its children."""
    root: list | tuple = [some[0]]
    for i in some[1:]:
        text, node = strings[i], root
        while isinstance(node, tuple):
            node = node[1].get(text[node[0]:node[0] + 1]) or next(iter(node[1].values()))
        other = strings[node[0]]
        if text == other:
            node.append(i)
            continue
        at, parent, node = shared(text, other), None, root
        while isinstance(node, tuple) and node[0] < at:
            parent, node = node, node[1][text[node[0]:node[0] + 1]]
        if isinstance(node, tuple) and node[0] == at:
            node[1][text[at:at + 1]] = [i]
            continue
        fork = (at, {text[at:at + 1]: [i], other[at:at + 1]: node})
        if parent is None:
            root = fork
        else:
            parent[1][text[parent[0]:parent[0] + 1]] = fork
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, tuple):
            todo += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            out += node
    return out
