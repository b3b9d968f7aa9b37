"""Token ids of whole texts, with the ids of words already seen kept per worker.

Only vocabularies that drop white space and never join text across it suit this cache: the ids
of a text are then the ids of its words in order.  ``word_bpe_49k.json`` is such a vocabulary.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words the vocabulary's own splitting rule forms, for lower-case text below U+0180, where
# every character is its own normal form.
LETTERS, NUMBERS, SPACES = "a-zªµºß-öø-ƀ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
OTHER = re.compile("[İƀ-\U0010ffff]|<\\|")
# str.split() takes these for white space, the vocabulary does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
CACHED_WORDS = 1_000_000


def vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The definition of a tokenizer, read where the job is submitted and sent to the tasks.
    ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Pieces(dict):
    """Ids of one piece of a word, straight from the merges."""

    def __init__(self, model):
        self.model = model
        self.bytes_as_text = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        text = piece if piece.isascii() and piece.isalnum() else self.bytes_as_text.pre_tokenize_str(piece)[0][0]
        ids = np.array([token.id for token in self.model.tokenize(text)], "<u4").tobytes()
        self[piece] = ids
        return ids


class _Words(dict):
    """Ids of a word between white space."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.pieces = tokenizer, _Pieces(tokenizer.model)

    def __missing__(self, word: str) -> bytes:
        if OTHER.search(word):
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            ids = b"".join(map(self.pieces.__getitem__, PIECES.findall(word.lower())))
        self[word] = ids
        return ids


class Encoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = _Words(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit numbers; none for null."""
        if not text:
            return b""
        if any(c in text for c in SEPARATORS):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) > CACHED_WORDS:
            self.words = _Words(self.tokenizer)
        return b"".join(map(self.words.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker and vocabulary: its cache outlives the task."""
    return Encoder(definition)
