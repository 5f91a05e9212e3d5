"""Boolean trigram queries: what a text must contain for a pattern to match.

A query is ``None`` (nothing is known to be mandatory), a trigram as an integer,
or a tuple ("and" | "or", query, ...). Trigrams are three bytes of the text with
A-Z in lower case, so one index serves patterns of either case.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as parser

import numpy as np

Query = None | int | tuple

#: Longer lists of alternatives are closed and start anew.
MAX_STRINGS = 64


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """The query that every text with a match of ``pattern`` satisfies."""
    parts: list[Query] = []
    _close(_walk(parser.parse(pattern, flags), {""}, parts), parts)
    return _join("and", parts)


def _walk(items, strings: set[str], parts: list[Query]) -> set[str]:
    """Read a sequence. ``strings`` are the possible texts of the run of known
    characters that ends here; a run that can't go on is added to ``parts``."""
    for kind, value in items:
        options = _options(kind, value)
        if options is None or len(options) * len(strings) > MAX_STRINGS:
            _close(strings, parts)
            strings = {""}
            _inner(kind, value, parts)
            if options is not None:
                strings = options
        else:
            strings = {a + b for a in strings for b in options}
    return strings


def _options(kind, value) -> set[str] | None:
    """All texts that an item can match, if they are few."""
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.AT:
        return {""}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _all(value[-1])
    if kind is op.BRANCH:
        each = [_all(x) for x in value[1]]
        return None if None in each else set().union(*each)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
        once = _all(value[2])
        return once if value[0] or once is None else once | {""}
    return None


def _all(items) -> set[str] | None:
    strings = {""}
    for kind, value in items:
        options = _options(kind, value)
        if options is None or len(options) * len(strings) > MAX_STRINGS:
            return None
        strings = {a + b for a in strings for b in options}
    return strings


def _inner(kind, value, parts: list[Query]) -> None:
    """What an item demands whose texts can't be listed."""
    if kind is op.SUBPATTERN:
        _close(_walk(value[-1], {""}, parts), parts)
    elif kind is op.BRANCH:
        each = []
        for branch in value[1]:
            own: list[Query] = []
            _close(_walk(branch, {""}, own), own)
            each.append(_join("and", own))
        parts.append(_join("or", each))
    elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
        _close(_walk(value[2], {""}, parts), parts)


def _close(strings: set[str], parts: list[Query]) -> None:
    each = []
    for text in sorted(strings):
        data = text.encode().lower()
        each.append(_join("and", [data[i] << 16 | data[i + 1] << 8 | data[i + 2] for i in range(len(data) - 2)]))
    parts.append(_join("or", each))


def _join(how: str, queries: list[Query]) -> Query:
    if how == "or" and None in queries:
        return None
    queries = list(dict.fromkeys(x for x in queries if x is not None))
    return (how, *queries) if len(queries) > 1 else queries[0] if queries else None


def trigrams(query: Query) -> set[int]:
    """All trigrams that a query names."""
    if isinstance(query, tuple):
        return set().union(*map(trigrams, query[1:]))
    return set() if query is None else {query}


def search(query: Query, postings: dict[int, np.ndarray]) -> np.ndarray:
    """Sorted numbers of the texts that satisfy a query which isn't ``None``."""
    if not isinstance(query, tuple):
        return postings.get(query, np.zeros(0, np.int64))
    found = search(query[1], postings)
    for part in query[2:]:
        more = search(part, postings)
        found = np.intersect1d(found, more, assume_unique=True) if query[0] == "and" else np.union1d(found, more)
    return found


def is_ascii_only(flags: int) -> bool:
    """Ignoring case is safe only where it is limited to ASCII: otherwise some
    other letters also match "k" and "s"."""
    return not flags & re.IGNORECASE or bool(flags & re.ASCII)
