"""SentencePiece encoding and decoding as shortest paths through a transducer.

The model file is compiled into three sets of arcs: the normaliser writes a
space as the visible mark, every vocabulary piece reads its own characters,
and a character that no piece holds is read by its UTF-8 byte pieces. A state
is the piece read last. An arc costs nothing where merging the two pieces'
characters, best pair first, gives back just these two pieces, and is closed
(infinite cost) otherwise. Every stretch of text has exactly one open path,
the one of least cost in the tropical semiring, and it is the segmentation
that byte-pair merging gives. Arcs between pieces are worked out when a text
first needs them.

A text falls apart wherever no piece holds the two neighbouring characters:
before the mark of each word, and often before punctuation. Such parts are
composed one by one, and the paths of recent ones are kept.
"""

from __future__ import annotations

import math
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.words import blocks

MARK = "▁"
#: Words that a table takes before it becomes the older one, whose words stay known until the next is full.
TABLE_ROWS = 600_000


class PieceTransducer:
    """Encodes and decodes with a byte-pair model file of the ``sentencepiece`` library."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as source:
            model.ParseFromString(source.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError(f"{path}: only byte-pair models that keep the text as it is are supported")
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.names = [p.piece for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN)
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (p.NORMAL, p.USER_DEFINED)}
        self.scores = {p.piece: p.score for p in model.pieces if p.type in (p.NORMAL, p.USER_DEFINED)}
        if any(MARK in x.lstrip(MARK) for x in self.ids):
            raise ValueError(f"{path}: pieces that span words are not supported")
        self.joined = {x[k : k + 2] for x in self.ids for k in range(len(x) - 1)}
        # Lengths of the pieces that merging can reach, longest first, by their last two characters.
        self.reached = {x for x in self.ids if len(x) > 1 and self.merge(x) == [x]}
        sizes: dict[str, set[int]] = {}
        for x in self.reached:
            sizes.setdefault(x[-2:], set()).add(len(x))
        self.sizes = {end: sorted(lengths, reverse=True) for end, lengths in sizes.items()}
        self.arcs: dict[tuple[str, str], bool] = {}
        self.paths: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def merge(self, text: str) -> list[str]:
        """Join neighbouring parts of ``text``, best-scored piece first and leftmost first, while any can be."""
        parts, score, never = list(text), self.scores.get, -math.inf
        gains = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while gains:
            gain = max(gains)
            if gain == never:
                break
            k = gains.index(gain)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del gains[k]
            if k:
                gains[k - 1] = score(parts[k - 1] + parts[k], never)
            if k < len(gains):
                gains[k] = score(parts[k] + parts[k + 1], never)
        return parts

    def open(self, a: str, b: str) -> bool:
        """Whether piece ``b`` may follow piece ``a``."""
        if len(self.arcs) >= 4 * TABLE_ROWS:
            self.arcs.clear()
        out = self.arcs[a, b] = self.merge(a + b) == [a, b]
        return out

    def shortest_path(self, word: str) -> list[int]:
        """Ids along the one open path through ``word``.

        Exactly one piece ends the open path to each position; where no
        longer piece does, it is the character itself.
        """
        last, arcs, reached = [""], self.arcs, self.reached
        for end in range(1, len(word) + 1):
            found = word[end - 1]
            for size in self.sizes.get(word[end - 2 : end], ()) if end > 1 else ():
                if size <= end and (piece := word[end - size : end]) in reached:
                    before = last[end - size]
                    known = not before or arcs.get((before, piece))
                    if known or known is None and self.open(before, piece):
                        found = piece
                        break
            last.append(found)
        out: list[int] = []
        end = len(word)
        while end:
            piece = last[end]
            out += [self.ids[piece]] if piece in self.ids else [self.bytes.get(b, self.unknown) for b in reversed(piece.encode())]
            end -= len(piece)
        return out[::-1]

    def path_of(self, word: str) -> list[int]:
        """The path through a word, put together from its independent parts."""
        joined, paths, out, at = self.joined, self.paths, [], 0
        for k in range(1, len(word) + 1):
            if k == len(word) or word[k - 1 : k + 1] not in joined:
                part = word[at:k]
                path = paths.get(part) or self.older.get(part)
                if path is None:
                    path = paths[part] = self.shortest_path(part)
                out += path
                at = k
        return out

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text; an empty text has none."""
        if not text:
            return []
        marked = (self.prefix + text).replace(" ", MARK)
        first, *rest = marked.split(MARK)
        words, marks = ([first] if first else []), 1
        for part in rest:
            if part:
                words.append(MARK * marks + part)
                marks = 1
            else:
                marks += 1
        if marks > 1:
            words.append(MARK * (marks - 1))
        out: list[int] = []
        for word in words:
            path = self.paths.get(word)
            if path is None:
                if len(self.paths) >= TABLE_ROWS:
                    self.older, self.paths = self.paths, {}
                path = self.paths[word] = self.older.get(word) or self.path_of(word)
            out += path
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space put before it."""
        parts, held = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                held.append(self.byte_of[i])
                continue
            if held:
                parts.append(held.decode(errors="replace"))
                held = bytearray()
            parts.append(self.names[i])
        parts.append(held.decode(errors="replace"))
        return "".join(parts).replace(MARK, " ").removeprefix(self.prefix)


_transducers: dict[str, PieceTransducer] = {}


def transducer(path: str) -> PieceTransducer:
    """The compiled model of this Python process; later tasks go on with its arcs and paths."""
    if path not in _transducers:
        _transducers[path] = PieceTransducer(path)
    return _transducers[path]


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", model: str | None = None) -> DataFrame:
    """``id_column`` and ``pieces``, the piece ids of the whole text; none for a missing or empty one.

    ``model`` is the path of the model file on the executors, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = _path(model)

    def run(batches):
        model = transducer(path)
        for batch in blocks(batches, "text"):
            ids = [model.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.list_(pa.int32()))], ["id", "pieces"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, f"id {docs.schema[id_column].dataType.simpleString()}, pieces array<int>").withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, id_column: str = "doc_id", pieces_column: str = "pieces", model: str | None = None) -> DataFrame:
    """``id_column`` and ``text`` of piece ids; missing ids give an empty text."""
    path = _path(model)

    def run(batches):
        model = transducer(path)
        for batch in batches:
            texts = [model.decode(x or []) for x in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(pieces_column).alias("pieces"))
    return rows.mapInArrow(run, f"id {encoded.schema[id_column].dataType.simpleString()}, text string").withColumnRenamed("id", id_column)
