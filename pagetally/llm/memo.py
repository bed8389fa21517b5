"""Remembered results for values that come again and again, within bounded memory."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Memo(dict):
    """Results of a function of a string, computed at the first use.

    It starts afresh when it holds `limit` results, and never keeps long strings,
    so its memory stays bounded whatever the input.
    """

    def __init__(self, compute: Callable[[str], Any], limit: int = 500_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key: str) -> Any:
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
