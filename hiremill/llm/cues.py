"""Fast regex search over long texts in which matches are rare.

``re`` tries a pattern with no literal prefix at every position. Plain substring search finds the
few candidate start positions many times faster, so the regex only has to run at those.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush


class PrefixedPattern:
    """A regex whose matches always start with one of the ASCII prefixes in ``cues``.

    The prefix search is case-insensitive and treats all characters in ``alike`` as equivalent.
    """

    def __init__(self, pattern: re.Pattern, cues: Iterable[str], alike: str = ""):
        self.pattern = pattern
        self.groups = pattern.groups
        equivalents = alike.lower().encode("ascii")
        translation_table = bytes.maketrans(
            equivalents, equivalents[:1] * len(equivalents)
        )
        self._folding = bytes(range(256)).lower().translate(translation_table)
        self._cues = [self._folded(prefix) for prefix in cues]

    def finditer(self, text: str) -> Iterator[re.Match]:
        """Yield the same matches as ``pattern.finditer``, in the same order."""
        normalized, end = self._folded(text), 0
        heap = sorted(
            (pos, prefix)
            for prefix in self._cues
            if (pos := normalized.find(prefix)) >= 0
        )
        while heap:
            pos, prefix = heappop(heap)
            if pos >= end and (match := self.pattern.match(text, pos)):
                end = match.end()
                yield match
            if (pos := normalized.find(prefix, max(pos + 1, end))) >= 0:
                heappush(heap, (pos, prefix))

    def _folded(self, text: str) -> bytes:
        """Normalize text, replacing each non-ASCII character with one ``?`` to preserve offsets."""
        return text.encode("ascii", "replace").translate(self._folding)
