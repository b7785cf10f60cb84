"""Pack documents into training sequences with almost no padding.

Each task encodes its documents and fills sequences as it goes. What does not fill a sequence
by itself waits in a bounded pool and is placed by vector bin packing: of the pieces that fit the
open sequence's free tokens, segments and loss-bearing tokens, the one whose demands point most
in the direction of what is free goes next (largest dot product). A gap that nothing fits is
closed by cutting a piece. The last pieces of a task go to sequences whose length is a power of
two, so they need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tokens import Encoder, text_chunks

PIECES = ("doc_id long, start long, length long, doc_tokens long, loss_tokens long, sequence_id long, offset long, "
          "ids binary")


@dataclass(frozen=True)
class Limits:
    """Limits of one sequence, and how many pieces wait for a place; more wait while they are too short to fill sequences."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096
    pool: int = 256


@dataclass
class Piece:
    """The ids of a document from ``start`` on; those from ``loss_from`` on bear loss."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    loss_from: int

    def loss(self, end: int) -> int:
        return max(0, end - max(self.start, self.loss_from))


class Packer:
    """Fills sequences; ``rows`` collects the placed pieces."""

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id, self.pool, self.rows = limits, first_id, [], []
        self.waiting = 0

    def add(self, piece: Piece) -> None:
        """Places whole sequences of ``piece`` at once where the loss limit allows, and pools the rest."""
        full = self.limits.tokens
        while len(piece.ids) - piece.start >= full and piece.loss(piece.start + full) <= self.limits.loss_tokens:
            self._write([(piece, piece.start, piece.start + full)])
            piece.start += full
        if piece.start < len(piece.ids):
            self.pool.append(piece)
            self.waiting += len(piece.ids) - piece.start

    def _holds(self, sequences: int) -> bool:
        """Whether the waiting pieces have the tokens of twice as many sequences, or the segments of as many."""
        return self.waiting >= 2 * sequences * self.limits.tokens or len(self.pool) >= sequences * self.limits.segments

    def relieve(self) -> None:
        """Fills sequences if the pool is full, until half of it is left or too little for a full sequence."""
        if len(self.pool) >= self.limits.pool and self._holds(2):
            while len(self.pool) > self.limits.pool // 2 and self._holds(1):
                self._fill()

    def finish(self) -> None:
        """Fills sequences until no piece waits."""
        while self.pool:
            self._fill()

    def _fill(self) -> None:
        most = self.limits
        size = np.array([len(p.ids) - p.start for p in self.pool])
        loss = np.array([p.loss(len(p.ids)) for p in self.pool])
        room = min(most.tokens, 1 << int(size.sum()).bit_length() - 1)
        free, segments, free_loss, placed = room, most.segments, most.loss_tokens, []
        waits = np.ones(len(self.pool), bool)
        while free and segments and waits.any():
            fits = waits & (size <= free) & (loss <= free_loss)
            if fits.any():
                fit = size * (free / most.tokens**2) + segments / most.segments**2 + loss * (free_loss / most.loss_tokens**2)
                at = int(np.argmax(np.where(fits, fit, -1.0)))
                end = len(self.pool[at].ids)
            else:
                at = int(np.argmax(np.where(waits, size, -1)))
                piece = self.pool[at]
                end = min(len(piece.ids), piece.start + free, max(piece.start, piece.loss_from) + free_loss)
                if end == piece.start:
                    break
            piece = self.pool[at]
            placed.append((piece, piece.start, end))
            free, segments, free_loss = free - (end - piece.start), segments - 1, free_loss - piece.loss(end)
            waits[at] = False
        # Segments or loss ran out first: shorten the sequence to a power of two.
        surplus = (room - free) - (1 << (room - free).bit_length() - 1)
        while surplus:
            piece, start, end = placed.pop()
            if end - start > surplus:
                placed.append((piece, start, end - surplus))
            surplus -= min(surplus, end - start)
        self._write(placed)
        for piece, _, end in placed:
            piece.start = end
        self.pool = [p for p in self.pool if p.start < len(p.ids)]
        self.waiting -= sum(end - start for _, start, end in placed)

    def _write(self, placed: list[tuple[Piece, int, int]]) -> None:
        offset = 0
        for piece, start, end in placed:
            self.rows.append((piece.doc_id, start, end - start, len(piece.ids), piece.loss(end), self.next_id, offset,
                              piece.ids[start:end].astype("<u4").tobytes()))
            offset += end - start
        self.next_id += 1

    def taken(self) -> pa.RecordBatch:
        """The rows placed since the last call."""
        kinds = [pa.int64()] * 7 + [pa.binary()]
        columns = list(zip(*self.rows)) or [()] * 8
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [p.split()[0] for p in PIECES.split(", ")])


def packed(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, limits: Limits) -> Iterator[pa.RecordBatch]:
    """Packs one task's documents; sequence ids begin anew in each task's own range."""
    encoder, packer = Encoder(tokenizer), Packer(limits, TaskContext.get().partitionId() << 40)
    for batch in batches:
        for rows in text_chunks(batch, "text"):
            prompts, prompt_ends = encoder(rows.column("prompt"))
            ids, ends = encoder(rows.column("text"))
            for i, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                prompt = prompts[prompt_ends[i]:prompt_ends[i + 1]]
                packer.add(Piece(doc_id, np.concatenate([prompt, ids[ends[i]:ends[i + 1]], [end_id]]), 0, len(prompt)))
                packer.relieve()
            yield packer.taken()
    packer.finish()
    yield packer.taken()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: ``doc_id``, ``start`` and ``length`` (ids of the document), ``doc_tokens`` (all its ids, the
    end id included), ``loss_tokens``, ``sequence_id``, ``offset`` (ids of the sequence before the piece) and
    ``ids`` (little-endian unsigned 32-bit integers). ``prompt`` names a column whose text comes first and
    bears no loss.

    A null text gives the end id alone. Every row is packed by itself, equal rows and null ids included.
    An empty table gives an empty table, and other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", (F.col(prompt) if prompt else F.lit("")).alias("prompt"))
    return rows.mapInArrow(lambda batches: packed(batches, tokenizer, end_id, limits), PIECES)
