"""Tokenize documents and split long token sequences into pieces."""

from __future__ import annotations

import json
import os
import re
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quarterlens.llm.batches import map_texts

ID_BYTES = 4

_DEFAULT_VOCABULARY = "word_bpe_49k.json"
_CHUNK_BYTES = 4 << 20
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 40

# Punctuation that is split off the end of a word. Excludes apostrophes and special-token delimiters.
_TRAILING_PUNCTUATION = b'!"#$%&()*+,-./:;=?@[\\]^_`{}~'

# Latin, Greek and Cyrillic letters. Unlike combining marks and Hangul, they never compose with adjacent letters.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]

# Normalizer and pre-tokenizer steps under which case and whitespace are ignored and punctuation ends a word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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


class WordTokenCache(dict):
    """Cache of token ids by word. Words repeat, so most are encoded only once per executor process."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        letter_map = _build_letter_map(tokenizer)
        self.letters = frozenset(letter_map)
        self.spelling = str.maketrans(letter_map)

    def of_whole(self, text: bytes) -> bytes:
        """Encode a full text and return its token ids as little-endian unsigned 32-bit integers."""
        return _pack_ids(
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def of_words(self, texts: list[bytes]) -> list[bytes]:
        """Encode texts from their distinct words. Matches :meth:`of_whole` if the tokenizer ignores case and whitespace."""
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = pa.array(
            list(
                map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
            ),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_TRAILING_PUNCTUATION)
        if stem != word and stem[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        if word != word.lower() and b"<" not in word:
            return self[word.lower()]
        text = word.decode(errors="replace")
        if self.letters.issuperset(text):
            ids = _pack_ids(
                [
                    token.id
                    for token in self.model.tokenize(text.translate(self.spelling))
                ]
            )
        else:
            ids = self.of_whole(word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def tokenize_into_pieces(
    docs: DataFrame, max_tokens: int, vocabulary: str | None = None, end_id: int = 1
) -> DataFrame:
    """Encode each full text, append ``end_id`` and split the ids into pieces of at most ``max_tokens``.

    ``vocabulary`` is the path to a ``tokenizers`` JSON file on the driver, by default the word-level
    BPE in ``TOKENIZER_DIR``. Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit). A null or empty text yields one piece containing only ``end_id``. Every
    row gets its own pieces regardless of its id, and other columns are ignored.
    """
    path = vocabulary or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    tokenizer = Tokenizer.from_file(str(path))
    use_word_cache = encodes_word_by_word(tokenizer)
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    end_token = _pack_ids([end_id])
    piece_bytes = max_tokens * ID_BYTES

    def encode_and_split(texts: list[bytes]) -> list[list[bytes]]:
        # A broadcast value outlives a task, so storing the word cache in it lets this process reuse it across tasks.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = WordTokenCache(
                broadcast_state.value["tokenizer"]
            )
        encoder = broadcast_state.value["encoder"]
        encoded = (
            ids + end_token
            for ids in (
                encoder.of_words(texts)
                if use_word_cache
                else map(encoder.of_whole, texts)
            )
        )
        return [
            [
                ids[start : start + piece_bytes]
                for start in range(0, len(ids), piece_bytes)
            ]
            for ids in encoded
        ]

    pieces = docs.select(
        "doc_id",
        map_texts(encode_and_split, "array<binary>", _CHUNK_BYTES).alias("pieces"),
    )
    return pieces.selectExpr(
        "doc_id", "posexplode_outer(pieces) AS (piece, ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's configuration lets :meth:`WordTokenCache.of_words` reproduce its ids."""
    config = json.loads(tokenizer.to_str())
    normalizers, pre_tokenizers = (
        config[stage] or {} for stage in ("normalizer", "pre_tokenizer")
    )
    steps = [
        *normalizers.get("normalizers", ()),
        *pre_tokenizers.get("pretokenizers", ()),
    ]
    added_token_checks = [
        re.fullmatch(r"<\|\w+\|>", token["content"]) and not token["normalized"]
        for token in config["added_tokens"]
    ]
    has_unsupported_options = (
        config["truncation"] or config["padding"] or config["model"].get("dropout")
    )
    return (
        steps == _WORD_NORMALIZERS
        and all(added_token_checks)
        and not has_unsupported_options
    )


def _build_letter_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter to its normalized, pre-tokenized form inside a word.

    Normalization and pre-tokenization dominate the tokenizer's cost, and words made of these letters can skip both.
    """
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not tokenizer.normalizer
        or not tokenizer.pre_tokenizer
        or any(map(str.isalpha, added_tokens))
    ):
        return {}
    normalized = {
        letter: tokenizer.normalizer.normalize_str(f"a{letter}a") for letter in _LETTERS
    }
    pre_tokenized = {
        letter: tokenizer.pre_tokenizer.pre_tokenize_str(word)
        for letter, word in normalized.items()
    }
    words = {
        letter: splits[0][0]
        for letter, splits in pre_tokenized.items()
        if len(splits) == 1
    }
    return {
        letter: word[1:-1]
        for letter, word in words.items()
        if word[0] == word[-1] == "a"
    }


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
