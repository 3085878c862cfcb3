"""Token ids of whole texts, by the tokenizers library."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

END = 1  # closes every document
KNOWN_CHARS = 6_000_000  # in all the words whose ids a worker keeps


class Encoder:
    """Encodes texts word by word and remembers the ids of words.

    Tokenizers that split at white space never join characters across a space
    between two visible characters. So a text's ids are those of its words,
    each with the space before it. A text with any other space (doubled, or
    next to a tab or a line break) is encoded in one go.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # special tokens' names in a text are ordinary text
        self.known: dict[str, bytes | None] = {}
        self.size = 0  # characters of the known words

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, text: str | None) -> bytes:
        """The text's ids as unsigned 32-bit numbers, then the end id; a null text counts as empty."""
        first, *words = (text or "").split(" ")
        new = list(set(words).difference(self.known))
        if self.size + sum(map(len, new)) > KNOWN_CHARS:
            self.known, self.size, new = {}, 0, list(set(words))
        if new:
            self.size += sum(map(len, new))
            plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
            self.known.update(dict.fromkeys(new))
            self.known.update(zip(plain, self._encode([f" {w}" for w in plain])))
        parts = [self.known[w] for w in words]
        if None in parts or first[-1:].isspace() or (words and not first):
            return self._encode([text])[0] + END.to_bytes(4, "little")
        return b"".join([*self._encode([first]), *parts, END.to_bytes(4, "little")])


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker process and tokenizer definition."""
    return Encoder(definition)


def encoded(definition: str, texts: Iterator[str | None]) -> Iterator[np.ndarray]:
    """Ids of each text with the end id."""
    ids = encoder(definition).ids
    for text in texts:
        yield np.frombuffer(ids(text), "<u4")


def read_definition(path: str) -> str:
    """The tokenizer file as text. It is read where the job starts and travels to the executors with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
