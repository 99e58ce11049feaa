"""Which letter triples a text must hold for a regular expression to match in it."""

from __future__ import annotations

from re import _constants as K
from re import _parser

#: Alternatives followed through optional parts and small character sets before the text seen so far is closed.
MOST_STRINGS = 32

#: A Boolean query in disjunctive form: the text holds all triples of at least one set. ``None`` asks for nothing.
Query = frozenset[frozenset[str]] | None


def trigram_query(pattern: str) -> Query:
    """The query every match of ``pattern`` fulfils, on lower-cased text.

    The pattern is read from left to right, keeping the set of strings that the
    part read so far can be. Where that set would grow too large, its triples are
    required and a new set begins. ``None`` means that any text may match.
    """
    return _simplest(_required(list(_parser.parse(pattern)))[1])


def _required(items: list) -> tuple[set[str] | None, Query]:
    """All strings that ``items`` can match, or None if they are too many, and the triples they need."""
    strings, query, closed = {""}, None, False
    for op, value in items:
        found, inner = _one(op, value)
        if found is not None and len(found) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in found}
            continue
        query = _both(query, _of_strings(strings))
        closed = True
        if found is not None and len(found) <= MOST_STRINGS:
            strings = found
        else:
            query, strings = _both(query, inner), {""}
    return (None if closed else strings), _both(query, _of_strings(strings))


def _one(op, value) -> tuple[set[str] | None, Query]:
    if op is K.LITERAL:
        return {chr(value).lower()}, None
    if op is K.AT:
        return {""}, None
    if op is K.IN and all(kind is K.LITERAL for kind, _ in value):
        return {chr(v).lower() for _, v in value}, None
    if op is K.SUBPATTERN:
        return _required(list(value[-1]))
    if op is K.BRANCH:
        branches = [_required(list(branch)) for branch in value[1]]
        every = None if any(found is None for found, _ in branches) else set().union(*(found for found, _ in branches))
        return every, _either([query for _, query in branches])
    if op in (K.MAX_REPEAT, K.MIN_REPEAT):
        least, most, item = value
        found, query = _required(list(item))
        if (least, most) == (0, 1) and found is not None:
            return found | {""}, None
        if least == most and found is not None and len(found) ** least <= MOST_STRINGS:
            return _required(list(item) * least)
        return None, query if least else None
    return None, None


def _of_strings(strings: set[str]) -> Query:
    return _either([frozenset([frozenset(s[k : k + 3] for k in range(len(s) - 2))]) if len(s) > 2 else None for s in strings])


def _either(queries: list[Query]) -> Query:
    return None if None in queries else _simplest(frozenset().union(*queries))


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return b if a is None else a
    return _simplest(frozenset(x | y for x in a for y in b))


def _simplest(query: Query) -> Query:
    """Drop the sets that hold another one."""
    return query if query is None else frozenset(x for x in query if not any(y < x for y in query))
