"""Packing documents into training sequences of several context sizes.

Documents are routed to the smallest context that holds them. Long windows are
packed first; the gap that a long document leaves is filled with documents of
shorter tiers, and a document is cut only where none fits. Sequences of one size
are dealt into step groups that hold the same number of tokens.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import arrow_schema_of, text_slices
from tallyhouse.llm.encoding import WordEncoder

TIERS = (2048, 1024, 512, 256)
#: Documents waiting to be packed in one task.
WAITING = 4096
STEP_TOKENS = 32 * TIERS[0]

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context long, step_group long"
)


class TierPacker:
    """Packs the documents of one task, in the order they come.

    Pieces waiting for a sequence are (length, number, doc_id, start, ids, doc_tokens);
    the number makes them distinct.
    """

    def __init__(self, first_id: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers = sorted(tiers, reverse=True)
        self.step_tokens = step_tokens
        self.next_id = self.next_step = first_id
        self.steps: dict[int, tuple[int, int]] = {}
        self.waiting: list[tuple] = []
        self.seen = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Take a document; whole windows of the longest context leave at once."""
        longest, total, start = self.tiers[0], len(ids) // 4, 0
        while total - start >= longest:
            yield from self._close([(longest, 0, doc_id, start, ids[4 * start : 4 * (start + longest)], total)], longest)
            start += longest
        if start < total:
            self._wait(doc_id, start, ids[4 * start :], total)
        if len(self.waiting) >= WAITING:
            yield from self._pack(last=False)

    def finish(self) -> Iterator[tuple]:
        """Pack what is left."""
        yield from self._pack(last=True)

    def _wait(self, doc_id, start: int, ids: bytes, total: int) -> None:
        self.seen += 1
        insort(self.waiting, (len(ids) // 4, self.seen, doc_id, start, ids, total))

    def _take(self, most: int) -> tuple | None:
        """The longest waiting piece of at most ``most`` ids."""
        at = bisect_right(self.waiting, (most, self.seen + 1))
        return self.waiting.pop(at - 1) if at else None

    def _pack(self, last: bool) -> Iterator[tuple]:
        tokens = sum(p[0] for p in self.waiting)
        while self.waiting and (last or tokens >= self.tiers[0]):
            # A full sequence exists while enough ids wait for the longest document's tier.
            context = next((t for t in reversed(self.tiers) if t >= self.waiting[-1][0]), self.tiers[0])
            if tokens < context:
                context = next((t for t in self.tiers if t <= tokens), None)
            room, held = context or tokens, []
            while room:
                piece = self._take(room) or self._cut(room)
                held.append(piece)
                room -= piece[0]
            tokens -= context or tokens
            yield from self._close(held, context or self.tiers[0])

    def _cut(self, room: int) -> tuple:
        """The first ``room`` ids of the shortest waiting piece; the rest waits on."""
        _, number, doc_id, start, ids, total = self.waiting.pop(0)
        self._wait(doc_id, start + room, ids[4 * room :], total)
        return room, number, doc_id, start, ids[: 4 * room], total

    def _close(self, held: list[tuple], context: int) -> Iterator[tuple]:
        sequence, offset = self.next_id, 0
        self.next_id += 1
        step, room = self.steps.get(context, (0, 0))
        if not room:
            step, room = self.next_step, self.step_tokens // context
            self.next_step += 1
        self.steps[context] = step, room - 1
        for length, _, doc_id, start, ids, total in held:
            yield doc_id, start, length, ids, total, sequence, offset, context, step
            offset += length


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1) -> DataFrame:
    """Encode and pack ``docs`` (doc_id, text); one row for each piece of a document.

    ``end_id`` is appended to every document. ``ids`` holds the piece's token ids as
    little-endian unsigned 32-bit integers, ``offset`` its place in sequence
    ``sequence_id``, ``context`` the length the sequence is padded to. Every task
    packs its own documents, so at most its last sequence is not full. A missing
    text counts as empty, repeated rows are packed as often as they come, and an
    empty table gives no pieces.
    """
    end = np.array([end_id], "<u4").tobytes()
    arrow = arrow_schema_of(PIECES)

    def run(batches):
        encoder = WordEncoder(vocabulary)
        packer = TierPacker(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    rows.extend(packer.add(doc_id, ids + end))
                yield from as_batches(rows)
        yield from as_batches(list(packer.finish()))

    def as_batches(rows):
        for i in range(0, len(rows), WAITING):
            columns = zip(*rows[i : i + WAITING])
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES)
