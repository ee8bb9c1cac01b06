"""Which trigrams must a text hold for a regular expression to match it?

The answer is an AND of clauses; each clause is an OR of trigram sets,
one of which must be present as a whole.  Letters are compared in lower
case, so the answer holds for either case.  Patterns that promise no
trigram give no clause and must be tried on every text.
"""

from __future__ import annotations

import re
from re import _constants as kinds
from re import _parser as parser

#: More spellings of one stretch than this are not followed.
MOST_SPELLINGS = 64

Clause = frozenset[frozenset[str]]


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def _clause(spellings: set[str]) -> list[Clause]:
    needs = {_trigrams(s) for s in spellings}
    return [] if not needs or frozenset() in needs else [frozenset(needs)]


def _read(items) -> tuple[set[str] | None, list[Clause]]:
    """All spellings of a sequence, if they are few, else None; and the clauses found on the way."""
    run: set[str] = {""}
    clauses: list[Clause] = []
    whole = True
    for kind, value in items:
        part: set[str] | None = None
        inner: list[Clause] = []
        if kind is kinds.LITERAL:
            part = {chr(value).lower()}
        elif kind is kinds.SUBPATTERN:
            part, inner = _read(value[3])
        elif kind is kinds.BRANCH:
            branches = [_read(b)[0] for b in value[1]]
            part = None if None in branches else set().union(*branches)
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
            low, high, body = value
            once, below = _read(body)
            if (low, high) == (0, 1) and once is not None:
                part = once | {""}
            elif low >= 1:
                inner = below if once is None else _clause(once)
        clauses += inner
        joined = None if part is None else {a + b for a in run for b in part}
        if joined is None or len(joined) > MOST_SPELLINGS:
            clauses += _clause(run)
            whole, run = False, part or {""}
        else:
            run = joined
    if whole:
        return run, clauses
    return None, clauses + _clause(run)


def trigram_query(pattern: str) -> list[Clause]:
    """The clauses that a text must satisfy for ``pattern`` to match it."""
    spellings, clauses = _read(parser.parse(pattern, re.IGNORECASE))
    return clauses + (_clause(spellings) if spellings is not None else [])
