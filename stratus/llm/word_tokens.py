"""Token ids of whole texts from a tokenizer file, with a cache of words.

Some tokenizers drop white space and never join characters across it.  Their
ids for a text are the ids of its words in order, so each distinct word is
encoded once per worker and texts are put together from the cache.  Any other
tokenizer encodes whole texts.

Most new words are lower-case letters, maybe with marks such as a comma behind them.
Where normalisation and splitting leave such letters as they are, they go straight
to the tokenizer's model, which takes a fraction of the time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

ID_TYPE = np.dtype("<u4")

# After these marks upper and lower case may compose differently.
_COMBINING = re.compile("[̀-ͯ]")

_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,;:!?]*)")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.words: dict[bytes, bytes] = {}
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        whole, parts = self._encode(["ab  Cd\n\tef", "ab", "Cd", "ef", "cd"]), None
        parts = whole[1:4]
        self.by_word = whole[0] == b"".join(parts)
        self.lower = whole[2] == whole[4]
        self.marks = {"": b""}
        self.pieces = self._model_pieces() if self.by_word else None
        if self.pieces is not None:
            self.model = self.tokenizer.model
            self.id_bytes = [i.to_bytes(ID_TYPE.itemsize, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]

    def _model_pieces(self) -> dict[int, str] | None:
        """How the model spells each plain letter; None if words of such letters do not reach it whole."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if splitter is None or (normalizer is not None and normalizer.normalize_str(_LETTERS) != _LETTERS):
            return None
        pieces = {ord(c): "".join(piece for piece, _ in splitter.pre_tokenize_str(c)) for c in _LETTERS}
        marked = [piece for piece, _ in splitter.pre_tokenize_str(f"{_LETTERS}.,")]
        return pieces if marked == [_LETTERS.translate(pieces), ".,"] else None

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=ID_TYPE).tobytes() for e in found]

    def _encode_words(self, words: list[bytes]) -> None:
        """Add new words to the cache."""
        others = []
        for word in words:
            plain = self.pieces is not None and _PLAIN_WORD.fullmatch(word.decode("utf-8"))
            if not plain:
                others.append(word)
                continue
            letters, marks = plain.groups()
            if marks not in self.marks:
                self.marks[marks] = self._encode([marks])[0]
            ids = [self.id_bytes[token.id] for token in self.model.tokenize(letters.translate(self.pieces))]
            self.words[word] = b"".join(ids) + self.marks[marks]
        self.words.update(zip(others, self._encode([w.decode("utf-8") for w in others])))

    def _words_of(self, text: str) -> list[bytes]:
        """The words of a text between ASCII white space, A-Z lower-cased where that changes no id."""
        raw = text.encode("utf-8", "replace")
        if self.lower and (text.isascii() or not _COMBINING.search(text)):
            lowered = raw.lower()
            if not any(a in lowered for a in self.added):
                raw = lowered
        return raw.split()

    def encode(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        """The ids of each text in order; NULL counts as empty."""
        for text in texts:
            if not self.by_word:
                yield self._encode([text or ""])[0]
                continue
            words = self._words_of(text or "")
            new = list(set(words).difference(self.words))
            if new:
                if len(self.words) + len(new) > self.max_words:
                    self.words, new = {}, list(set(words))
                self._encode_words(new)
            yield b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept with its cache for the worker's next tasks."""
    return TextEncoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
