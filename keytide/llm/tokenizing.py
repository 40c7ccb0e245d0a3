"""Encode text as token ids on executors, using a vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import struct
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from keytide.llm.arrays import iter_word_batches

# Operators exchange token ids as binary values: packed unsigned little-endian ints of this type.
ID_TYPE = "<u4"
ID_BYTES = 4

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Preprocessing used by word-level BPE vocabularies: lowercase, split into words, drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_CONTROL_TOKEN = re.compile(r"<\|\w+\|>")

# Latin, Greek and Cyrillic letters whose preprocessing does not depend on adjacent characters.
_SIMPLE_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]"
_SIMPLE_WORD_AND_REST = re.compile(
    rf"({_SIMPLE_LETTER}+)((?![A-Za-z])[\x00-\x7F].*)?", re.DOTALL
)

# Together these limits keep each task's word cache under 150 MB.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32


def get_default_vocabulary_path() -> str:
    """Return the path of the default vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so that executors do not need access to the file."""

    definition: Broadcast[str]
    size: int
    by_word: bool
    """Whether encoding each space-separated word gives the same ids as encoding the whole text."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a ``tokenizer.json`` file on the driver and broadcast it."""
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            spark.sparkContext.broadcast(definition),
            size,
            _by_word(json.loads(definition)),
        )


class Encoder(dict):
    """A per-task tokenizer whose dict entries cache the token ids of previously seen words.

    Most words in a corpus are cache hits, and an uncached word of simple letters can be passed
    directly to the tokenizer model. Combined, this is several times faster than encoding whole
    texts.
    """

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition.value)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.by_word
        self._end = _pack_ids([end_id])
        self._split_word = self._tokenizer.model.tokenize
        letters = re.findall(_SIMPLE_LETTER, "".join(map(chr, range(0x500))))
        self._spelling = {
            ord(letter): self._prepare(letter) for letter in letters if self._by_word
        }

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids, followed by the end token id."""
        if not self._by_word:
            return self._tokenize(text) + self._end
        chunks = (
            b"".join(map(self.__getitem__, words)) for words in iter_word_batches(text)
        )
        return b"".join([*chunks, self._end])

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return self._tokenize(word)
        word_match = _SIMPLE_WORD_AND_REST.fullmatch(word.decode(errors="replace"))
        if word_match is None:
            ids = self._tokenize(word)
        elif word_match[2]:
            ids = self[word_match[1].encode()] + self[word_match[2].encode()]
        else:
            tokens = self._split_word(word_match[1].translate(self._spelling))
            ids = _pack_ids([token.id for token in tokens])
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _prepare(self, letter: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        ((pre_tokenized, _),) = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normalized
        )
        return pre_tokenized

    def _tokenize(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return _pack_ids(encoding.ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _by_word(definition: dict) -> bool:
    return (
        (definition.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and all(
            _CONTROL_TOKEN.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
    )
