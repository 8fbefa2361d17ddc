"""Fast whole-text encoding with a tokenizer file, for use inside Spark tasks.

Both kinds of byte-pair tokenizers used here split a text at white space before
they merge, so a text's ids are those of its chunks (a run of white space and
the characters up to the next one). Chunks repeat a lot; each worker encodes a
chunk once and joins the stored ids. Texts with unusual white space, where the
split could differ, are encoded in one piece.
"""

from __future__ import annotations

import os
import re

import numpy as np

_CHUNK = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
_UNUSUAL_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
_LATIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+\Z")

#: Byte-level vocabularies write each byte as one printable character: these bytes as themselves, the rest from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE}
_BYTE_CHARS |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _BYTE_CHARS)}


class _ChunkIds(dict):
    """Ids of chunks as little-endian unsigned 32-bit integers, filled on demand.

    Once half of the ``most`` chunks are stored they are put aside, and only those that come up again return.
    """

    def __init__(self, path: str, most: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model, self.most = self.tokenizer.model, most
        self.earlier: dict[str, bytes] = {}
        self.folds = self.tokenizer.normalizer is not None  # lower case, white space dropped
        sample = [" plain", "Größe", " élan", "Word", "THE"]
        self.direct = all(self._word(s) == self.whole(s) for s in sample)

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        """A word of Latin letters is one unit for the tokenizer, so its model can take it directly."""
        plain = word.strip().lower() if self.folds else word
        found = self.model.tokenize(plain.encode().decode("latin-1").translate(_BYTE_CHARS))
        return np.asarray([t.id for t in found], dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.earlier.get(chunk)
        if ids is None:
            ids = self._encode(chunk)
        if len(chunk) <= 64:
            if len(self) >= self.most // 2:
                self.earlier = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def _encode(self, chunk: str) -> bytes:
        if self.direct and _LATIN_WORD.match(chunk):
            return self._word(chunk)
        elif self.direct and chunk[-1] in ".,;:!?" and _LATIN_WORD.match(chunk, 0, len(chunk) - 1):
            return self[chunk[:-1]] + self[chunk[-1]]
        return self.whole(chunk)


_LOADED: dict[str, _ChunkIds] = {}


class TextEncoder:
    """Encodes whole texts with the tokenizer file at ``path``, without special tokens.

    One per worker and file; no more than ``most_chunks`` are stored, which take about 100 MB.
    """

    def __init__(self, path: str, most_chunks: int = 400_000) -> None:
        if path not in _LOADED:
            _LOADED[path] = _ChunkIds(path, most_chunks)
        self._chunks = _LOADED[path]

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; nothing for NULL."""
        if not text:
            return b""
        if _UNUSUAL_SPACE.search(text):
            return self._chunks.whole(text)
        return b"".join(map(self._chunks.__getitem__, _CHUNK.findall(text)))

    def id_bytes(self) -> np.ndarray:
        """For a byte-level vocabulary: how many bytes of text each id stands for."""
        vocabulary = self._chunks.tokenizer.get_vocab(with_added_tokens=True)
        sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            sizes[i] = len(token)
        return sizes


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
