"""A bounded store for what was worked out per word, kept from task to task."""

from __future__ import annotations

import sys
from collections.abc import Callable


class WordCache(dict):
    """Remembers the last ``most`` to ``2 * most`` words; ``cache[word]`` computes what is missing.

    When it is full, its words become the old generation, from which words still in use come back.
    """

    def __init__(self, compute: Callable[[str], bytes], most: int = 400_000):
        super().__init__()
        self.compute, self.most, self.old = compute, most, {}

    def put(self, word: str, value: bytes) -> None:
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        self[word] = value

    def put_all(self, found: dict[str, bytes]) -> None:
        """Add many words at once."""
        if len(self) + len(found) > self.most:
            self.old = dict(self)
            self.clear()
        self.update(found)

    def __missing__(self, word: str) -> bytes:
        found = self.old.get(word)
        if found is None:
            found = self.compute(word)
        self.put(word, found)
        return found


def kept_in_process(name: str, make: Callable[[], object]) -> object:
    """The object called ``name`` of this Python process, made on first use.

    Functions reach a task by value, so a module's globals would last for that task only.
    """
    kept = sys.__dict__.setdefault("_likelens_kept", {})
    if name not in kept:
        kept[name] = make()
    return kept[name]
