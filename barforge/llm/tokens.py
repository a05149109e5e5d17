"""Fast exact tokenisation: words repeat, so each distinct one is encoded once.

Splitting before a single space never changes a tokenizer's pieces unless the
space lies inside a longer run of white space, so a text is encoded chunk by
chunk through a bounded cache; texts with such runs, or with the name of a special
token (which gives that token's id, as in a plain call), are encoded whole. New words
of Latin letters, with or without a stop or a line break between two of them, go
straight to the tokenizer's model, as its other steps would leave them in one
piece each.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

_INNER_SPACE = re.compile(r"\s \s")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(rf"([{_LETTERS}]+)([.,;:!?]?)(?:\n([{_LETTERS}]+)([.,;:!?]?))?")


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The tokenizer's JSON text; ``folder`` defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class WordEncoder:
    """Texts to ids as little-endian unsigned 32-bit bytes; null is empty."""

    def __init__(self, spec: str, cache_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache_words = cache_words
        self.cache: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        letters = re.findall(f"[{_LETTERS}]", "".join(map(chr, range(256))))
        self.letters = {ord(c): self._piece(c) for c in letters}
        self.lead = self._piece(" a").removesuffix("a")
        self.stops = dict(zip(".,;:!?", self._whole(list(".,;:!?")))) | {"": b""}
        self.line_break = self._whole(["\n"])[0]

    def _piece(self, text: str) -> str:
        """A text of one piece as the model sees it."""
        normal = self.tokenizer.normalizer
        [(piece, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(
            normal.normalize_str(text) if normal else text)
        return piece

    def _model_ids(self, lead: str, word: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(lead + word.translate(self.letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: set[str]) -> None:
        """Put the ids of words that follow a space into the cache."""
        other = []
        for word in words:
            if plain := _PLAIN_WORD.fullmatch(word):
                ids = self._model_ids(self.lead, plain[1]) + self.stops[plain[2]]
                if plain[3]:
                    ids += self.line_break + self._model_ids("", plain[3]) + self.stops[plain[4]]
                self.cache[word] = ids
            else:
                other.append(word)
        self.cache.update(zip(other, self._whole([" " + w for w in other])))

    def _whole(self, texts: list[str]) -> list[bytes]:
        import numpy as np
        return [np.array(e.ids, "<u4").tobytes() for e in
                self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _INNER_SPACE.search(text) or any(s in text for s in self.special):
            return self._whole([text])[0]
        first, *words = text.split(" ")
        try:
            return self._whole([first])[0] + b"".join(map(self.cache.__getitem__, words))
        except KeyError:
            if len(self.cache) > self.cache_words:
                self.cache.clear()
            self._learn({w for w in words if w not in self.cache})
            return self._whole([first])[0] + b"".join(map(self.cache.__getitem__, words))


@lru_cache(maxsize=2)
def shared_encoder(spec: str) -> WordEncoder:
    """One encoder a worker process, whose cache serves all its tasks."""
    return WordEncoder(spec)
