"""Token ids of whole texts, by a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or else the word-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


# Lower-case letters, then signs that no contraction begins with.
LETTERS_AND_SIGNS = re.compile("([a-z\u00df-\u00f6\u00f8-\u00ff]+)([.,;:!?*#$%&|]*)")


def encode_whole(tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


class WordIds(dict):
    """Ids of words, as bytes, found when first asked for.

    Most new words are a known one with other signs after it or in other case. Where
    the vocabulary treats letters and signs apart and ignores case, such a word is put
    together from its parts, and plain letters go straight to the vocabulary's model.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer, self._model, self._by_part = tokenizer, tokenizer.model, True
        probe = ["Reading", "THE", "books,", "\u00c9t\u00e9.", "a|", "Unseenish***", "x?!"]
        self._by_part = all(
            self[word.encode()] == array("I", encode_whole(tokenizer, word)).tobytes() for word in probe
        )
        self.clear()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        parts = LETTERS_AND_SIGNS.fullmatch(text.lower()) if self._by_part else None
        if parts and parts[2]:
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        elif parts and parts[1].isascii():
            ids = array("I", [token.id for token in self._model.tokenize(parts[1])]).tobytes()
        else:
            ids = array("I", encode_whole(self._tokenizer, text)).tobytes()
        self[word] = ids
        return ids


class Encoder:
    """Encodes texts in a worker.

    Where a vocabulary drops white space, a text's ids are those of its words, one
    after another. Words repeat, so each is encoded once and remembered, up to
    ``cache_words`` of them (some 200 MB). Other vocabularies encode whole texts.
    """

    def __init__(self, path: str, cache_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._cache_words = cache_words
        self._words = WordIds(self._tokenizer)
        probe = ["One", "two,", "3rd", "it's"]
        alone = [i for word in probe for i in encode_whole(self._tokenizer, word)]
        self._by_word = encode_whole(self._tokenizer, "  One two,\n3rd\tit's ") == alone

    @property
    def bits(self) -> int:
        """Bits that the largest id needs."""
        return max(1, (self._tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())

    def encode(self, text: bytes | None, end_id: int | None = None) -> np.ndarray:
        """Ids of a text in UTF-8 (null: empty), then ``end_id`` if given."""
        end = b"" if end_id is None else np.array([end_id], ID_TYPE).tobytes()
        if not text:
            return np.frombuffer(end, ID_TYPE)
        if not self._by_word:
            return np.frombuffer(np.array(encode_whole(self._tokenizer, text.decode()), ID_TYPE).tobytes() + end, ID_TYPE)
        if len(self._words) > self._cache_words:
            self._words.clear()
        return np.frombuffer(b"".join([*map(self._words.__getitem__, text.split()), end]), ID_TYPE)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder, which keeps its known words from task to task."""
    return Encoder(path)
