"""Per-piece results of a tokenizer, kept between texts.

Byte-pair tokenizers treat the words of a text one by one, so what is worked out
for a word once serves all its occurrences. The memory is bounded: when it is
full, only pieces seen since the last time it was full stay.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from tokenizers import Tokenizer

PIECES_KEPT = 300_000
# Letters or digits with marks behind them, which byte-pair tokenizers part; no
# apostrophe, which may begin a contraction, and no "<", which may begin a special
# string.
LETTERS_AND_MARKS = re.compile(r"([^\W_]+)([!#$%&()*+,\-./:;=?@\[\]^_`{|}~]+)")


class PieceMemory(dict):
    """Maps a piece of text to ``work(piece)``, computed at the first use."""

    def __init__(self, work: Callable[[str], bytes], size: int = PIECES_KEPT):
        super().__init__()
        self.work, self.size, self.older = work, size, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        found = self.older.get(piece)
        if found is None:
            found = self.work(piece)
        self[piece] = found
        return found


_loaded: dict[tuple[type, str], object] = {}


def loaded(kind: type, definition: str):
    """One ``kind(tokenizer)`` per worker process for a tokenizer's JSON definition."""
    key = (kind, definition)
    if key not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        _loaded[key] = kind(Tokenizer.from_str(definition))
    return _loaded[key]


def definition_of(path: str) -> str:
    """The JSON definition in a local tokenizer file; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
