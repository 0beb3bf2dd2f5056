"""Token ids of whole texts, encoding each distinct piece once.

Byte-pair encoding never merges across the points where a tokenizer first splits a text,
so a text's ids are the ids of its pieces in turn. Pieces repeat far more often than
they are new, and a Python worker keeps the ids of the pieces it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Pieces remembered by one Python worker; past this it starts afresh. A worker lives on after its
# task, so what it remembers takes room from whatever runs next.
MOST_PIECES = 400_000

# Letters that the patterns below know: ASCII and Latin-1.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Any other character beyond ASCII. A word that holds one is left to the tokenizer as a whole.
OTHER = rf"[^\x00-\x7f\s{LETTERS}]"
# Where each tokenizer splits a text: one keeps white space, the other drops it and lower-cases.
PIECES = {
    "byte_bpe_50k.json": rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+",
    "word_bpe_49k.json": rf"(?i:'s|'t|'re|'ve|'m|'ll|'d)|[{LETTERS}]+|[0-9]|[^\s{LETTERS}0-9]+",
}
WHOLE_WORD = {
    "byte_bpe_50k.json": rf" ?(?:(?!{OTHER})\S)*+{OTHER}\S*|",
    "word_bpe_49k.json": rf"(?:(?!{OTHER})\S)*+{OTHER}\S*|",
}
LOWER_CASED = {"word_bpe_49k.json"}

def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write ASCII and Latin-1 characters."""
    letters = ByteLevel(add_prefix_space=False, use_regex=False)
    return {i: letters.pre_tokenize_str(chr(i))[0][0] for i in range(256)}


def encoded_whole(text: str) -> bool:
    """True for texts that may hold special tokens, or separators that only Python takes for white space."""
    return any(mark in text for mark in ("<|", "\x1c", "\x1d", "\x1e", "\x1f"))


class Places(dict):
    """Gives every new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts with a tokenizer file, piece by piece."""

    def __init__(self, path: str, most_pieces: int = MOST_PIECES) -> None:
        self.most_pieces = most_pieces
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        name = os.path.basename(path)
        self.lower = name in LOWER_CASED
        self.plain_pieces = re.compile(PIECES[name]).findall
        self.mixed_pieces = re.compile(WHOLE_WORD[name] + PIECES[name]).findall
        self.has_other = re.compile(rf"[^\x00-\x7f{LETTERS}]").search
        self.letters = byte_letters()
        self.forget()

    def forget(self) -> None:
        self.known = Places()
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def split(self, text: str) -> list[str]:
        return self.plain_pieces(text) if text.isascii() or not self.has_other(text) else self.mixed_pieces(text)

    def learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces; those of all pieces lie end to end."""
        others = [p for p in pieces if not p.isascii() and self.has_other(p)]
        found = dict(zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)))
        tokenize, letters, space = self.model.tokenize, self.letters, self.letters[ord(" ")]
        new = []
        for piece in pieces:
            if piece in found:
                new.append(found[piece].ids)
                continue
            if self.lower:
                piece = piece.lower()
            written = piece.replace(" ", space) if piece.isascii() and piece.isprintable() else piece.translate(letters)
            new.append([t.id for t in tokenize(written)])
        ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.uint32)])
        self.ends = np.concatenate([self.ends, ends])

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; a NULL text has none."""
        if len(self.known) > self.most_pieces:
            self.forget()
        whole = [i for i, t in enumerate(texts) if t and encoded_whole(t)]
        pieces = [self.split(t) if t else [] for t in texts]
        for i in whole:
            pieces[i] = []
        flat = list(chain.from_iterable(pieces))
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        if len(self.known) > before:
            self.learn(list(islice(self.known, before, None)))
        lengths = self.ends[at + 1] - self.ends[at]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.ends[at] - stops[:-1], lengths) + np.arange(stops[-1])]
        cuts = stops[np.cumsum([0, *map(len, pieces)])]
        found = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        for i in whole:
            found[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return found


@lru_cache(maxsize=2)
def encoder(path: str, most_pieces: int = MOST_PIECES) -> PieceEncoder:
    """The encoder of this Python worker, kept from one task to the next."""
    return PieceEncoder(path, most_pieces)


def slices(texts: list, most_chars: int = 2_000_000):
    """Cut a batch of texts into ``(first, texts)`` of bounded size; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > most_chars:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text or "")
    if texts:
        yield first, texts[first:]
