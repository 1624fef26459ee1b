"""Exact token counts for a byte-level vocabulary, merged in numpy batches.

Texts are cut into pieces as the vocabulary prescribes. New pieces are held as
one ragged array of symbols; in every round each piece merges its own
lowest-ranked pair, all pieces at once, until none has a pair left. The symbols
that survive are the piece's tokens.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_text
from tallyhouse.llm.encoding import byte_symbols

#: A run of white space with what follows it: pieces never reach across these.
CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: White space besides spaces and newlines, for which the cut above may differ.
OTHER_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0  -     　]")
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = np.iinfo(np.int64).max
#: Pieces of more bytes are merged one by one: rounds over all their symbols would take too long.
LONG_PIECE = 1000


class PairMerger:
    """Counts the symbols left of byte strings once all merges are applied."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = len(vocabulary)
        self.first = np.array([vocabulary[c] for _, c in sorted(byte_symbols().items())], np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of pairs of symbols, NONE for pairs without a merge, and the symbols that they become."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NONE), self.merged[self.ranks[at]]

    def count(self, pieces: list[bytes]) -> np.ndarray:
        counts = np.zeros(len(pieces), np.int64)
        is_long = np.fromiter((len(p) > LONG_PIECE for p in pieces), bool, len(pieces))
        for i in np.flatnonzero(is_long).tolist():
            counts[i] = self.count_long(pieces[i])
        counts[~is_long] = self.count_together([p for p in pieces if len(p) <= LONG_PIECE])
        return counts

    def count_together(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols left of each piece. A round merges every piece's lowest-ranked pair."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts, rows = lengths.copy(), np.repeat(np.arange(len(pieces)), lengths)
        symbols = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        while len(symbols) > 1:
            # ranks[i]: rank of the pair (i, i + 1), NONE across rows
            ranks, merged = self.rank(symbols[:-1], symbols[1:])
            ranks = np.append(np.where(rows[:-1] == rows[1:], ranks, NONE), NONE)
            starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            sizes = np.diff(np.append(starts, len(rows)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            chosen = (ranks == lowest) & (ranks != NONE)
            # Of overlapping pairs, as in a run of one symbol, every other one merges.
            index = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen, -1, index))
            chosen &= (index - run_start) % 2 == 1
            symbols[chosen] = merged[chosen[:-1]]
            keep = np.append(True, ~chosen[:-1]) & (lowest != NONE)
            counts -= np.bincount(rows[chosen], minlength=len(counts))
            symbols, rows = symbols[keep], rows[keep]
        return counts

    def count_long(self, piece: bytes) -> int:
        """Symbols left of one piece. Places are kept by rank, so that a round touches only its own pairs."""
        symbols = self.first[np.frombuffer(piece, np.uint8)]
        n = left = len(symbols)
        before, after = np.arange(-1, n), np.arange(1, n + 2)
        ranks, merged = np.full(n, NONE), np.zeros(n, np.int64)
        places: dict[int, list[int]] = {}
        queue: list[int] = []

        def note(at: np.ndarray) -> None:
            """Look up the pairs that start at these places."""
            ranks[at], merged[at] = self.rank(symbols[at], symbols[after[at]])
            at = at[ranks[at] != NONE]
            for rank, place in zip(ranks[at].tolist(), at.tolist()):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(queue, rank)
                places[rank].append(place)

        note(np.arange(n - 1))
        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(places.pop(rank))
            at = at[ranks[at] == rank]
            if not len(at):
                continue
            # Of overlapping pairs, as in a run of one symbol, every other one merges.
            index = np.arange(len(at))
            run_start = np.maximum.accumulate(np.where(np.append(True, after[at[:-1]] != at[1:]), index, 0))
            at = at[(index - run_start) % 2 == 0]
            gone = after[at]
            symbols[at] = merged[at]
            ranks[at] = ranks[gone] = NONE
            after[at] = after[gone]
            before[after[at]] = at
            left -= len(at)
            changed = np.unique(np.append(at, before[at]))
            note(changed[(changed >= 0) & (after[changed] < n)])
        return left


class TokenCounter:
    """Token counts of texts, remembering those of up to about ``max_chunks`` words."""

    def __init__(self, path: str, max_chunks: int = 1_000_000):
        import regex

        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        self.merger = PairMerger(file["model"])
        special = [re.escape(t["content"]) for t in file["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.piece = regex.compile(PIECE)
        self.max_chunks = max_chunks
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        if len(self.known) > self.max_chunks:
            self.known.clear()
        parts: list[tuple[int, list[str]]] = []
        fixed = [0] * len(texts)
        for i, text in enumerate(texts):
            split = self.special.split(text or "") if self.special else [text or ""]
            fixed[i] = len(split) - 1  # a special string is one token
            parts += [(i, self._chunks(part)) for part in split]
        self._learn(list(set().union(*(c for _, c in parts)).difference(self.known)))
        for i, chunks in parts:
            fixed[i] += sum(map(self.known.__getitem__, chunks))
        return fixed

    def _chunks(self, text: str) -> list[str]:
        return self.piece.findall(text) if OTHER_SPACE.search(text) else CHUNK.findall(text)

    def _learn(self, chunks: list[str]) -> None:
        """Cut new chunks into pieces and merge those."""
        pieces = [self.piece.findall(c) for c in chunks]
        counts = self.merger.count([p.encode() for some in pieces for p in some])
        ends = np.cumsum([0, *map(len, pieces)])
        totals = np.append(0, np.cumsum(counts))
        self.known.update(zip(chunks, (totals[ends[1:]] - totals[ends[:-1]]).tolist()))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): bytes, tokens and whether they exceed ``limit``.

    Special strings inside texts count as one token. A missing or empty text has
    no bytes and no tokens; repeated rows are counted each.
    """

    def start():
        counter = TokenCounter(vocabulary)

        def apply(batch):
            text = batch.column("text")
            return {
                "doc_id": batch.column("doc_id"),
                "n_bytes": pc.fill_null(pc.binary_length(text), 0),
                "n_tokens": counter.count(text.to_pylist()),
            }

        return apply

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_text(rows, start, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
