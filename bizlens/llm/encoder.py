"""Token ids of whole texts by a public tokenizer, each different word encoded once.

A tokenizer never merges across a single space between two visible
characters, nor between a letter or digit and the punctuation that ends its word, nor
across a single line break, so a text can be cut there. Natural text repeats its words,
and a table of their ids turns most of the work into look-ups.
"""

from __future__ import annotations

import os
from array import array
from string import punctuation

#: Words that a table takes before it becomes the older one.
TABLE_ROWS = 900_000
#: First character after the Latin letters, whose classes are the same in all Unicode versions.
LATIN_END = "\u0250"


class WordEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    ``keeps_spaces`` says whether a space belongs to the word after it (as in
    byte-level vocabularies) or is dropped. Strings of special tokens in a
    text count as ordinary text. A full word table is set aside and a new one
    begun, which takes over the words still in use; the one before it goes.
    """

    def __init__(self, path: str, keeps_spaces: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.lead = " " if keeps_spaces else ""
        self.table: dict[str, bytes] = {}  # words that follow a space
        self.bare: dict[str, bytes] = {} if keeps_spaces else self.table  # line breaks, and what follows them or ends a word
        self.older = self.table, self.bare

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, word: str) -> tuple[str, list[str]]:
        """The parts of a word that the tokenizer encodes independently of each other; the first follows the space."""
        lines = word.split("\n")
        if len(lines) > 1 and any(not x or x[0].isspace() or x[-1].isspace() for x in lines):
            return word, []
        out = []
        for k, line in enumerate(lines):
            if k:
                out.append("\n")
            core = line.rstrip(punctuation)
            if core and core != line and core[-1] < LATIN_END and core[-1].isalnum():
                out += [core, line[len(core) :]]
            else:
                out.append(line)
        return out[0], out[1:]

    def _fill(self, table: dict[str, bytes], older: dict[str, bytes], texts: set[str], lead: str) -> None:
        """Put the ids of ``texts`` into a table, from the older one where it has them."""
        table.update((x, older[x]) for x in texts if x in older)
        new = [x for x in texts if x not in table]
        if new:
            table.update(zip(new, self._ids([lead + x for x in new] if lead else new)))

    def _learn(self, words: list[str]) -> None:
        cut = {w: self._cut(w) for w in words}
        self._fill(self.table, self.older[0], {first for first, _ in cut.values() if first not in self.table}, self.lead)
        self._fill(self.bare, self.older[1], {x for _, rest in cut.values() for x in rest if x not in self.bare}, "")
        self.table.update((w, self.table[first] + b"".join([self.bare[x] for x in rest])) for w, (first, rest) in cut.items() if rest)

    def encode(self, text: str) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers."""
        if not self.lead:  # such vocabularies hold lower case only
            text = text.encode().lower().decode().replace("\n", " ")
        first, *rest = text.split(" ")
        if not self.lead:
            first, rest = "", [first, *rest]
        new = [w for w in set(rest) if w not in self.table]
        if self.lead and any(not w or w[0].isspace() or w[-1].isspace() for w in (first, *new)):
            return self._ids([text])[0]
        if new:
            if len(self.table) + len(self.bare) + len(new) > TABLE_ROWS:
                self.older, self.table = (self.table, self.bare), {}
                self.bare = {} if self.lead else self.table
                new = set(rest)
            self.table.update((w, self.older[0][w]) for w in new if w in self.older[0])
            self._learn([w for w in new if w not in self.table])
        head = self._ids([first])[0] if first else b""
        return head + b"".join(map(self.table.__getitem__, rest))


_encoders: dict[tuple[str, bool], WordEncoder] = {}


def encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file; later tasks go on with its word table."""
    key = (path, keeps_spaces)
    if key not in _encoders:
        _encoders[key] = WordEncoder(path, keeps_spaces)
    return _encoders[key]
