"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from martflow.llm.texts import apply_text_udf

# Maximum entry count and word length for the cache each Python worker keeps during a job.
WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_BYTES = 48

# A plain word is Latin-1 letters with optional trailing punctuation. Apostrophes are excluded
# because they may start a contraction.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '!"#$%&()*+,-./:;=?'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")
_PROBE_TEXT = f"One two,  3\tFOUR.\n\n(five) {_LETTERS}{_PUNCTUATION} ".encode()


def _encode_packed(tokenizer: Tokenizer, text: bytes, type_code: str) -> bytes:
    encoding = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    return array(type_code, encoding.ids).tobytes()


class WordTokenCache(dict):
    """Cache of packed token ids per word, populated lazily on first lookup.

    Plain words go directly to the tokenizer's model, with normalization and pre-tokenization
    precomputed per letter. Frequent words appear early, so a full cache stops accepting entries
    instead of evicting.
    """

    def __init__(self, tokenizer: Tokenizer, type_code: str):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._type_code = type_code
        self._spellings = {ord(letter): self._spelt(letter) for letter in _LETTERS}

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of all words in ``text``."""
        return b"".join(map(self.__getitem__, text.split()))

    def _spelt(self, letter: str) -> str:
        if normalizer := self._tokenizer.normalizer:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer := self._tokenizer.pre_tokenizer:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter

    def __missing__(self, word: bytes) -> bytes:
        plain_match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not plain_match:
            ids = _encode_packed(self._tokenizer, word, self._type_code)
        elif plain_match[2]:
            ids = self[plain_match[1].encode()] + self[plain_match[2].encode()]
        else:
            tokens = self._model.tokenize(plain_match[1].translate(self._spellings))
            ids = array(self._type_code, [token.id for token in tokens]).tobytes()
        if len(self) < WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, vocabulary size and end-of-document token id.

    With ``by_word``, each distinct word is encoded once and cached, which is many times faster.
    This mode suits tokenizers that discard whitespace and split letters from punctuation.
    """

    definition: str
    size: int
    end_id: int
    by_word: bool

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> Vocabulary:
        """Load a tokenizer file, disabling any configured truncation or padding."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word and WordTokenCache(tokenizer, "I").encode(
            _PROBE_TEXT
        ) != _encode_packed(tokenizer, _PROBE_TEXT, "I"):
            raise ValueError(f"{path} gives other ids when it goes word by word")
        size = max(end_id, *tokenizer.get_vocab().values()) + 1
        return cls(tokenizer.to_str(), size, end_id, by_word)

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: uint16 if every id fits, otherwise uint32."""
        return np.dtype("H" if self.size <= 1 << 16 else "I")

    def ids(self, spark: SparkSession) -> Column:
        """Tokenize ``text``, append ``end_id`` and pack as ``id_type``, treating null as empty."""
        # Workers reuse a broadcast value across a job's tasks, so the word cache in it persists too.
        broadcast_state = spark.sparkContext.broadcast({"definition": self.definition})
        type_code = self.id_type.char
        by_word = self.by_word
        end_token = array(type_code, [self.end_id]).tobytes()

        def token_ids(texts: list[bytes]) -> list[bytes]:
            state = broadcast_state.value
            if "words" not in state:
                state["tokenizer"] = Tokenizer.from_str(state["definition"])
                state["words"] = WordTokenCache(state["tokenizer"], type_code)
            if by_word:
                return [state["words"].encode(text) + end_token for text in texts]
            return [
                _encode_packed(state["tokenizer"], text, type_code) + end_token
                for text in texts
            ]

        return apply_text_udf(token_ids, "binary")
