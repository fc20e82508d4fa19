"""Token ids from vocabulary files: byte-level ranks, and tokenizers that treat every word alone."""

from __future__ import annotations

import base64
import re
from array import array
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How texts of this vocabulary family split into words before merging: contractions, then letters, digits or
# signs with an optional space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_encoder(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoder for a file with one base64-coded token and its id on each line; it knows no special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


# White space too long for the split pattern, which would run out of memory for going back over it.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{50000,}")


class TextEncoder:
    """Ids of whole texts by a file of ranks, however long their runs of white space are."""

    def __init__(self, path: str):
        self.path = path
        self.words = rank_encoder(path)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return rank_encoder(self.path, "(?s:.+)")

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The split pattern takes such a run as one word, but leaves its last character to what follows.
            end = run.end() if run.end() == len(text) else run.end() - 1
            parts += [self.words.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                      self.unsplit.encode_to_numpy(text[run.start():end], disallowed_special=())]
            at = end
        return np.concatenate([*parts, self.words.encode_to_numpy(text[at:], disallowed_special=())])


RUNS = re.compile(rb"[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds(dict):
    """The ids of words by a lower-case vocabulary that never merges over white space, as 32-bit numbers.

    Each word's ids are kept after its first use.  The collection starts anew when it is full, so that its memory
    stays bounded; very long words are not kept.
    """

    def __init__(self, path: str, most: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a marker's name in a text is ordinary text
        self.model = self.tokenizer.model
        self.most, self.longest = most, longest

    def __missing__(self, word: bytes) -> bytes:
        runs = RUNS.findall(word.lower()) if word.isascii() and b"'" not in word else []
        if len(runs) > 1:  # no token spans letters, digits and signs
            ids = b"".join(map(self.__getitem__, runs))
        elif word.isalpha():  # ASCII letters alone need only the merges
            ids = array("I", [t.id for t in self.model.tokenize(word.lower().decode())]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """A whole UTF-8 text's ids."""
        words = (text.lower() if text.isascii() else text).split()  # case makes no difference to the vocabulary
        return b"".join(map(self.__getitem__, words))
