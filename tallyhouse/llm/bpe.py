"""Encoding and decoding with a word-level byte-pair vocabulary.

Merging a word pair by pair needs a queue and looks at symbols many times. Here
an Aho-Corasick automaton finds all tokens in a word; from the left, the longest
token is taken that is compatible with the one before it, and the encoder steps
back where none is. Two tokens are compatible if merging their joined text would
give just these two, and a sequence whose neighbours are all compatible is
exactly what the merges yield. No place is tried twice, so the time is linear.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_text
from tallyhouse.llm.encoding import WordPieces, symbols
from tallyhouse.llm.token_files import ragged

#: Added to the last character of a word, which has tokens of its own.
WORD_END = 0x10000
NEVER = 1 << 60


class BacktrackingEncoder:
    """Exact merges of single words for a vocabulary with marked word ends."""

    def __init__(self, model: dict):
        import ahocorasick

        self.suffix = model["end_of_word_suffix"]
        self.ids = {self._mark(t): i for t, i in model["vocab"].items()}
        self.rules: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = map(self._mark, merge.split(" ") if isinstance(merge, str) else merge)
            self.rules[a, b] = rank
            self.parts.setdefault(a + b, (a, b, rank))
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            if len(token) == 1 or token in self.parts:
                self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.shorter = {t: self._longest_prefix(t) for t in self.ids}
        self.fits: dict[tuple[str, str], bool] = {}

    def _mark(self, token: str) -> str:
        if not token.endswith(self.suffix) or token == self.suffix:
            return token
        token = token.removesuffix(self.suffix)
        return token[:-1] + chr(ord(token[-1]) + WORD_END)

    def _longest_prefix(self, token: str) -> str | None:
        ends = (token[:n] for n in range(len(token) - 1, 0, -1))
        return next((t for t in ends if t in self.ids and (len(t) == 1 or t in self.parts)), None)

    def _seam(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols at one edge of a token as it grows, each with the rank that absorbs it."""
        out, absorbed = [(token, NEVER)], NEVER
        while token in self.parts:
            absorbed = self.parts[token][2]
            token = self.parts[token][side]
            out.append((token, absorbed))
        return out[::-1]

    def compatible(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens while both are being built."""
        known = self.fits.get((left, right))
        if known is None:
            known = self.fits[left, right] = self._compatible(self._seam(left, 1), self._seam(right, 0))
        return known

    def _compatible(self, left: list, right: list) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            rank = self.rules.get((a, b), NEVER)
            if rank < a_until and rank <= b_until and rank < NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode(self, word: str) -> list[int]:
        """Ids of one word in byte symbols."""
        word = word[:-1] + chr(ord(word[-1]) + WORD_END)
        if word in self.parts:
            return [self.ids[word]]
        longest: list[str] = [""] * len(word)
        for end, token in self.automaton.iter(word):
            longest[end + 1 - len(token)] = token  # ends come in ascending order
        open_ = bytearray(b"\1" * (len(word) + 1))
        taken: list[str] = []
        at, token = 0, longest[0]
        while at < len(word):
            while token and not (open_[at + len(token)] and (not taken or self.compatible(taken[-1], token))):
                token = self.shorter[token]
            if token:
                taken.append(token)
                at += len(token)
                token = longest[at] if at < len(word) else ""
            else:  # nothing fits here: never come back, and shorten the token before
                open_[at] = 0
                token = taken.pop()
                at -= len(token)
        return [self.ids[t] for t in taken]


def encode_documents(docs: DataFrame, vocabulary: str, max_words: int = 1_000_000) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text) as rows of doc_id and ids.

    No special tokens are added; special strings inside a text become their id. A
    missing or empty text has an empty list. Repeated rows are encoded each.
    """

    def start():
        with open(vocabulary, encoding="utf-8") as f:
            encoder = BacktrackingEncoder(json.load(f)["model"])
        pieces = WordPieces(vocabulary)
        known: dict[str, bytes] = {}

        def apply(batch):
            if len(known) > max_words:
                known.clear()
            if len(encoder.fits) > max_words:
                encoder.fits.clear()
            out = []
            for text in batch.column("text").to_pylist():
                cut = pieces.cut(text or "")
                for piece in set(cut).difference(known):
                    special = pieces.special.get(piece)
                    ids = encoder.encode(symbols(piece)) if special is None else [special]
                    known[piece] = np.array(ids, "<u4").tobytes()
                out.append(b"".join(map(known.__getitem__, cut)))
            return {"doc_id": batch.column("doc_id"), "ids": ragged(out, pa.list_(pa.int32()))}

        return apply

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_text(rows, start, "doc_id long, ids array<int>")


class OffsetTable:
    """All tokens' texts in one buffer, each led by a space, with the offset of each."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        texts = {i: t for t, i in file["model"]["vocab"].items()}
        texts |= {t["id"]: t["content"] for t in file["added_tokens"]}
        raw = [(" " + texts[i]).encode() if i in texts else b"" for i in range(max(texts) + 1)]
        self.text = np.frombuffer(b"".join(raw), np.uint8)
        self.offsets = np.cumsum([0, *map(len, raw)])
        self.lengths = np.diff(self.offsets)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts of lists of ids given flat with their ends (0 first)."""
        lengths = self.lengths[ids]
        until = np.append(0, np.cumsum(lengths))
        source = np.arange(until[-1]) + np.repeat(self.offsets[ids] - until[:-1], lengths)
        raw = self.text[source].tobytes()
        cuts = until[ends].tolist()
        return pa.array([raw[a + (b > a) : b] for a, b in zip(cuts, cuts[1:])], pa.binary()).cast(pa.string())


def decode_documents(encoded: DataFrame, vocabulary: str, slice_ids: int = 1_000_000) -> DataFrame:
    """Texts of ``encoded`` (doc_id, ids), special tokens included, as the vocabulary's decoder joins them.

    The vocabulary keeps neither letter case nor white space: tokens are written
    with their end-of-word marks and a space between them. Adds ``decoded``.
    """

    def start():
        table = OffsetTable(vocabulary)

        def apply(batch):
            ids = batch.column("ids")
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))
            texts, first = [], 0
            while first < len(ends) - 1:
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_ids, "right")) - 1)
                texts.append(table.decode(flat[ends[first] : ends[last]], ends[first : last + 1] - ends[first]))
                first = last
            return {"doc_id": batch.column("doc_id"), "ids": ids, "decoded": pa.concat_arrays(texts)}

        return apply

    return map_text(encoded.select("doc_id", "ids"), start, "doc_id long, ids array<int>, decoded string", column=None)
