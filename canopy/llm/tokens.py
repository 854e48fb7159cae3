"""Token ids of whole texts, each distinct word encoded once per worker process."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Id that marks the end of a document.
END_ID = 2

#: Distinct words a worker process keeps before it starts over (about 200 bytes each).
CACHED_WORDS = 600_000

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names).

    Read once on the driver and sent to the tasks, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder(dict):
    """Maps a word (UTF-8) to its ids as little-endian 32-bit integers, encoding it when first met.

    Holds for tokenizers that never join characters across white space and split
    letters from punctuation, with a byte-level alphabet. ``encode`` then equals
    the library's encoding of the whole text, at a fraction of the time, since
    most words of a corpus repeat.
    """

    def __init__(self, file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(file)
        self.model = self.tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.alphabet = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(128, 256)}

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(PUNCTUATION)
        text = core.decode()
        if not text.isalpha() or not text.isascii() and max(text) > "\xff":
            found = _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        elif len(core) < len(word):  # letters, then punctuation
            found = self[core] + self[word[len(core) :]]
        else:  # letters, each its own normal form
            text = text if text.isascii() and text.islower() else text.lower().translate(self.alphabet)
            found = _packed([t.id for t in self.model.tokenize(text)])
        self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        data = (text or "").encode()
        # Case matters to the joining of combining marks, and to special tokens such as <|endoftext|>.
        if b"\xcc" not in data and b"\xcd" not in data and b"<|" not in data:
            data = data.lower()
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, data.split()))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_encoder(file: str) -> WordEncoder:
    """One encoder per worker process and tokenizer, kept from task to task."""
    return WordEncoder(file)
