"""Find candidate secrets in text using regex rules and heuristics."""

import re
from typing import NamedTuple

CONTEXT_CHARS = 16

# Rules that define a secret, as (pattern, capture group of the secret, minimum length).
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

# Heuristics for possible secrets, in the same format: credential values, passwords in URLs and
# long tokens.
HEURISTICS = {
    "credential": (
        re.compile(
            r"""(?:(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)"""
            r"""["']?\x20*[:=]\x20*["']?|bearer\x20+)([^\s"']{7,}[^\s"',;.])""",
            re.ASCII | re.IGNORECASE,
        ),
        1,
        8,
    ),
    "login": (re.compile(r"://[^\s/:@]+:([^\s/@]+)@"), 1, 6),
    "token": (
        re.compile(r"[A-Za-z0-9_][A-Za-z0-9+/_.~-]{10,}[A-Za-z0-9+/_-]={0,2}"),
        0,
        12,
    ),
}
KINDS = (*RULES, *HEURISTICS)

# A token with no digit or lowercase-to-uppercase transition is treated as an ordinary word.
NON_WORD_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]")

# Any text containing a candidate matches this pattern, so non-matching texts can be skipped.
PREFILTER_PATTERN = r"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{24}|(?i:bearer)"


class Candidate(NamedTuple):
    """A candidate secret with its span (code points, end exclusive) and surrounding context.

    ``match_start`` is the start of the whole regex match, e.g. the variable name in an assignment.
    """

    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str
    match_start: int = 0


def find_candidates(text: str) -> list[Candidate]:
    """Return the leftmost non-overlapping matches of each kind, sorted by start, then `KINDS` order.

    A heuristic match is dropped if it is contained in a candidate that sorts before it.
    """
    spans = sorted(
        (match.start(group), rank, match.end(group), match.start())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            (RULES | HEURISTICS).items()
        )
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
        and (kind != "token" or NON_WORD_PATTERN.search(match[0]))
    )
    candidates, max_end = [], 0
    for start, rank, end, match_start in spans:
        if rank < len(RULES) or end > max_end:
            before = text[max(0, start - CONTEXT_CHARS) : start]
            value = text[start:end]
            after = text[end : end + CONTEXT_CHARS]
            candidates.append(
                Candidate(KINDS[rank], start, end, before, value, after, match_start)
            )
            max_end = max(max_end, end)
    return candidates
