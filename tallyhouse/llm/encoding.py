"""Token ids by the tokenizers library, each distinct word merged once per task.

A word-level vocabulary lower-cases a text, cuts it into words, digits and
punctuation, and merges each of them alone. Cutting is done here for whole
texts; the library's model then merges only pieces that the task has not seen,
which is over ten times as fast as handing it every text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import numpy as np

CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Lower-case texts of Latin script are cut by plain character ranges, which is
#: several times as fast as cutting by Unicode's classes.
LETTERS = "a-zªµºß-öø-ſ"
LATIN = re.compile(rf"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\s0-9{LETTERS}]+")
OTHER = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbeƀ-\U0010ffff]")
PROBE = "It's 3.5% of  Größe_x\n\tÉté's İ \xb2Ⅷ é!? Σας<|x|>"


def lower(text: str) -> str:
    """Lower case letter by letter, so that a sigma ending a word stays a sigma."""
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


class WordPieces:
    """Cuts texts into the pieces that a word-level vocabulary merges one by one.

    The vocabulary's special strings stay whole. Raises ValueError when the file
    describes another way of cutting.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {t.content: i for i, t in added.items()}
        self._special = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self._any = regex.compile(rf"{CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^\s\p{{L}}\p{{N}}]+")
        raw = PROBE.join(["", *self.special, ""])
        ours = [i for piece in self.cut(raw) for i in self.merge(piece)]
        if ours != self.tokenizer.encode(raw, add_special_tokens=False).ids:
            raise ValueError(f"{path} is not a word-level vocabulary of the supported kind")

    def cut(self, text: str) -> list[str]:
        if self.special and any(s in text for s in self.special):
            parts = self._special.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._cut(part))]
        return self._cut(text)

    def _cut(self, text: str) -> list[str]:
        text = lower(unicodedata.normalize("NFC", text))
        if OTHER.search(text):
            # White space of the standard pattern includes four separators that
            # the vocabulary keeps as symbols.
            return self._any.findall(text) if not re.search("[\x1c-\x1f]", text) else self._odd(text)
        return LATIN.findall(text)

    def _odd(self, text: str) -> list[str]:
        steps = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in steps]

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece, by the library's model."""
        if piece in self.special:
            return [self.special[piece]]
        return [t.id for t in self.tokenizer.model.tokenize(symbols(piece))]


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


_SYMBOLS = {chr(b): c for b, c in byte_symbols().items()}
_TABLE = str.maketrans(_SYMBOLS)


def symbols(piece: str) -> str:
    """A piece as byte-level vocabularies write it, one character for each UTF-8 byte."""
    return piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(_TABLE)


class WordEncoder:
    """Encodes texts with a word-level vocabulary file, without added special tokens.

    Ids are little-endian unsigned 32-bit integers in one ``bytes`` per text. A
    missing text counts as empty. At most about ``max_words`` pieces are remembered.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.pieces = WordPieces(path)
        self.max_words = max_words
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        if len(self.known) > self.max_words:
            self.known.clear()
        known, merge = self.known, self.pieces.merge
        out = []
        for text in texts:
            cut = self.pieces.cut(text or "")
            for piece in set(cut).difference(known):
                known[piece] = np.array(merge(piece), "<u4").tobytes()
            out.append(b"".join(map(known.__getitem__, cut)))
        return out
