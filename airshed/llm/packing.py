"""Pack tokenized documents into windows of fixed length by the sum-of-squares rule.

Each document is cut into full windows and a remainder. Remainders are placed
online: of all fill levels that leave room, take the one after which the squared
counts of partly filled windows sum to the least, which keeps the levels spread
out so that later remainders find a match. Where even that would crowd a level, a
window that is nearly full takes the remainder's beginning and is done; the rest
is placed anew. A level therefore never holds more than a few windows, whatever
the lengths. What is still partly filled when a task ends is joined and cut into
full windows, so each task pads one window at most. No rows are shuffled.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 1024
END_OF_DOCUMENT = 0
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: The split pattern of the byte-level tokenizer, as its published description gives it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Piece = tuple[int, int, np.ndarray]  # the document's place in the task, the piece's start, its ids


def load_encoding(definition: bytes):
    """A fast encoder with the vocabulary of a byte-level tokenizer file (JSON)."""
    import tiktoken

    # Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    parsed = json.loads(definition)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Packer:
    """Places pieces into windows of ``size`` ids; ``finished`` holds the pieces of closed windows."""

    def __init__(self, size: int, first_window: int = 0):
        self.size, self.next_window = size, first_window
        self.levels: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.counts = np.zeros(size + 1, np.int64)  # partly filled windows by fill; a full one counts as none
        self.finished: list[tuple[Piece, int, int]] = []

    def close(self, window: list[Piece]) -> None:
        offset = 0
        for piece in window:
            self.finished.append((piece, self.next_window, offset))
            offset += len(piece[2])
        self.next_window += 1

    def add(self, doc: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self.close([(doc, start, ids[start : start + self.size])])
        if whole < len(ids):
            self.place((doc, whole, ids[whole:]))

    def place(self, piece: Piece) -> None:
        n = len(piece[2])
        before, after = self.counts[: self.size - n + 1], self.counts[n : self.size + 1]
        # Change in the sum of squares when one window moves from its level to the level n higher.
        change = 2 * (after - before) + 2
        change[-1] -= 1 + 2 * after[-1]  # a window that fills up leaves the sum
        change[0] = 2 * after[0] + 1 if n < self.size else 0  # a new window leaves no level
        possible = before > 0
        possible[0] = True
        best = np.where(possible, change, np.iinfo(np.int64).max)
        level = len(best) - 1 - int(best[::-1].argmin())  # of equal choices the fullest
        if best[level] > 1:  # more than a window on a level of its own would add
            fuller = self.size - n + 1 + int(self.counts[self.size - n + 1 : self.size].argmax()) if n > 1 else 0
            if self.counts[fuller] > 0 and fuller:
                doc, start, ids = piece
                room = self.size - fuller
                self.put((doc, start, ids[:room]), fuller)
                self.place((doc, start + room, ids[room:]))
                return
        self.put(piece, level)

    def put(self, piece: Piece, level: int) -> None:
        """Add a piece to a window of the given fill; level 0 is a new window."""
        window = self.levels[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        filled = level + len(piece[2])
        if filled == self.size:
            self.close(window)
        else:
            self.levels[filled].append(window)
            self.counts[filled] += 1

    def join_open(self) -> None:
        """Close all partly filled windows by cutting their pieces into full ones; the last may stay short."""
        window, room = [], self.size
        for doc, start, ids in (piece for level in self.levels for w in level for piece in w):
            while len(ids):
                window.append((doc, start, ids[:room]))
                start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                if not room:
                    self.close(window)
                    window, room = [], self.size
        if window:
            self.close(window)
        self.levels = [[] for _ in range(self.size)]
        self.counts[:] = 0


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: where it starts, its length and checksum, and its place in a sequence.

    A document's ids are those of its text plus an end mark; a null or empty
    text has the end mark alone. Repeated rows are packed separately. Sequence
    ids are unique across tasks and repeat when a lost task runs again.
    """
    definition = Path(tokenizer_file).read_bytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(definition)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        waiting: dict[int, list] = {}  # documents with ids not yet written: doc_id, ids in all, ids left
        seen = 0

        def rows() -> pa.RecordBatch:
            out = []
            for (doc, start, ids), sequence, offset in packer.finished:
                known = waiting[doc]
                out.append((known[0], start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), known[1], sequence, offset))
                known[2] -= len(ids)
                if not known[2]:
                    del waiting[doc]
            packer.finished = []
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.uint32(END_OF_DOCUMENT))
                waiting[seen] = [doc_id, len(ids), len(ids)]
                packer.add(seen, ids)
                seen += 1
                if len(packer.finished) > 20_000:
                    yield rows()
            yield rows()
        packer.join_open()
        yield rows()

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)
