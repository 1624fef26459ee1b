"""Hashes of words and of word shingles, the same in every process."""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x5851F42D4C957F2D)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * MULTIPLIER
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """64-bit hashes of words, remembering up to about ``max_words``."""

    def __init__(self, max_words: int = 1_000_000):
        from xxhash import xxh3_64_intdigest

        self.digest = xxh3_64_intdigest
        self.max_words = max_words
        self.known: dict[str | bytes, int] = {}

    def __call__(self, words: list) -> np.ndarray:
        if len(self.known) > self.max_words:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.digest(word)
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of runs of ``width`` words, ascending; fewer words make one shingle."""
    return np.unique(ordered_shingles(words, width))


def ordered_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of runs of ``width`` words in text order."""
    n = max(len(words) - width + 1, min(len(words), 1))
    out = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        out = mixed(out + words[i : i + n])
    return out


#: Bytes hashed at once, and the longest word that is hashed together with others.
PIECE, LONG_WORD = 1 << 19, 1 << 17
_BLANK = bytes(range(9, 14))
_LOWER_BLANK = bytes.maketrans(_BLANK + bytes(range(65, 91)), b" " * len(_BLANK) + bytes(range(97, 123)))


class TextHasher:
    """64-bit hashes of all words of many texts at once.

    A word's hash is a polynomial of its bytes, so the words of a whole piece of text cost a few
    operations on arrays. A-Z count as a-z; words end at ASCII white space.
    """

    def __init__(self):
        base = int(MULTIPLIER)
        self.power = np.cumprod(np.append(np.uint64(1), np.full(PIECE, base, np.uint64)), dtype=np.uint64)
        self.inverse = np.cumprod(np.append(np.uint64(1), np.full(PIECE, pow(base, -1, 2**64), np.uint64)), dtype=np.uint64)
        self.letter = mixed(np.arange(1, 257, dtype=np.uint64))

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        joined = b" ".join(texts).translate(_LOWER_BLANK)
        starts, hashes, at = [], [], 0
        while at < len(joined):
            until = len(joined) if at + PIECE >= len(joined) else joined.rfind(b" ", at, at + PIECE)
            if until < 0:
                until = joined.find(b" ", at + PIECE)
                until = len(joined) if until < 0 else until
                start, found = np.array([at]), self.long_words(joined, [at], [until])
            else:
                start, found = self.piece(joined, at, until)
            starts.append(start)
            hashes.append(found)
            at = until + 1
        if not starts:
            return [np.empty(0, np.uint64) for _ in texts]
        ends = np.cumsum([len(t) + 1 for t in texts])
        return np.split(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends[:-1]))

    def piece(self, joined: bytes, at: int, until: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the words between two places."""
        letters = np.frombuffer(joined, np.uint8, until - at, at)
        inside = np.concatenate([[False], letters != 32, [False]])
        first = np.flatnonzero(inside[1:] & ~inside[:-1])
        last = np.flatnonzero(inside[:-1] & ~inside[1:])
        if not len(first):
            return first, np.empty(0, np.uint64)
        sums = np.append(np.uint64(0), np.cumsum(self.letter[letters] * self.power[: len(letters)], dtype=np.uint64))
        hashes = mixed((sums[last] - sums[first]) * self.inverse[first])
        long = np.flatnonzero(last - first > LONG_WORD)
        if len(long):
            hashes[long] = self.long_words(joined, (first[long] + at).tolist(), (last[long] + at).tolist())
        return first + at, hashes

    @staticmethod
    def long_words(joined: bytes, starts: list[int], ends: list[int]) -> np.ndarray:
        from xxhash import xxh3_64_intdigest

        return np.array([xxh3_64_intdigest(memoryview(joined)[a:b]) for a, b in zip(starts, ends)], np.uint64)


def shingle_sets(words: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For each text's word hashes, its distinct hashes of ``width`` words, ascending."""
    out = []
    for ordered in (np.sort(ordered_shingles(w, width)) for w in words):
        out.append(ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered)
    return out
