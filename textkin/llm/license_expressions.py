"""Licence expressions such as ``(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0``."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# How much each licence family restricts reuse, from 0 (unrestricted) to 1 (no permission).
RESTRICTION_SCORES = {
    "cc0": 0.1,
    "unlicense": 0.1,
    "0bsd": 0.1,
    "mit": 0.2,
    "isc": 0.2,
    "bsd": 0.2,
    "bsl": 0.2,
    "zlib": 0.2,
    "apache": 0.25,
    "cc-by": 0.3,
    "mpl": 0.5,
    "epl": 0.5,
    "cddl": 0.5,
    "lgpl": 0.55,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "eupl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.85,
    "cc-by-nc": 0.9,
    "unknown": 0.95,
    "reserved": 1.0,
}

# A copyleft software licence with an exception is scored as weak copyleft.
_WITH_EXCEPTION = dict.fromkeys(("lgpl", "gpl", "agpl"), 0.5)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
_FAMILY = re.compile(
    f"({'|'.join(sorted(RESTRICTION_SCORES, key=len, reverse=True))})(?![a-z])"
)


class LicenseTerms(NamedTuple):
    """The licence families in an expression and the lowest restriction score it allows."""

    labels: frozenset[str]
    restriction: float


def get_license_terms(identifier: str) -> LicenseTerms:
    """Return the terms for a lowercase identifier, such as ``gpl-3.0-or-later``."""
    family = match[1] if (match := _FAMILY.match(identifier)) else "unknown"
    return LicenseTerms(frozenset([family]), RESTRICTION_SCORES[family])


def tokenize_expression(line: str) -> Iterator[str]:
    """Yield lowercase tokens of the expression at the start of a line, ignoring trailing text."""
    line, pos, is_complete = line.lower(), 0, False
    while match := _TOKEN.match(line, pos):
        token, pos = match[1].rstrip(".:-"), match.end()
        if is_complete and token != ")" and token not in _PRECEDENCE:
            return
        is_complete = token != "(" and token not in _PRECEDENCE
        yield token


def to_postfix(tokens: list[str]) -> list[str]:
    """Convert to postfix with the shunting-yard algorithm. Raise ``ValueError`` if malformed."""
    output, operators, expects_operand = [], [], True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"{token!r} is out of place")
        if token == "(":
            operators.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while operators and _PRECEDENCE.get(operators[-1], -1) >= _PRECEDENCE.get(
                token, 0
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
                expects_operand = True
            elif not operators or operators.pop() != "(":
                raise ValueError("a bracket closes that was never opened")
    if expects_operand or "(" in operators:
        raise ValueError("the expression is cut off")
    return output + operators[::-1]


def evaluate(postfix: list[str]) -> LicenseTerms:
    """Evaluate an expression: OR takes the lower score, AND the higher, WITH adds an exception."""
    stack: list[str | LicenseTerms] = []

    def as_terms(operand: str | LicenseTerms) -> LicenseTerms:
        return get_license_terms(operand) if isinstance(operand, str) else operand

    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            if not (isinstance(left, str) and isinstance(right, str)):
                raise ValueError("WITH takes one licence and one exception")
            labels, restriction = get_license_terms(left)
            stack.append(
                LicenseTerms(labels, _WITH_EXCEPTION.get(min(labels), restriction))
            )
        else:
            left, right = as_terms(left), as_terms(right)
            combine = min if token == "or" else max
            restriction = combine(left.restriction, right.restriction)
            stack.append(LicenseTerms(left.labels | right.labels, restriction))
    return as_terms(stack.pop())
