"""A common interface for tokenizers whose tokens reproduce the input text byte for byte."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

# Byte-level vocabularies map these bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_CODE_POINT_TO_BYTE = {
    **{byte: byte for byte in _PRINTABLE},
    **dict(enumerate(_UNPRINTABLE, 256)),
}

# The regex that the byte-level pre-tokenizer uses to split text.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tokenizers and tiktoken may use different Unicode versions. These blocks have gained no letters or digits in a
# decade: Latin, Greek and Cyrillic, punctuation and symbols, kana, common Han, Hangul and emoji.
_STABLE_UNICODE_RANGES = "\0-\u052f\u1e00-\u206f\u20a0-\u27bf\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3\U0001f300-\U0001f6ff"
_UNSTABLE_CHAR_PATTERN = re.compile(f"[^{_STABLE_UNICODE_RANGES}]")

# Beyond this many characters, a single unbroken run could cause a stack overflow in tiktoken.
_MAX_TIKTOKEN_LENGTH = 200_000

_SPACE_MARK = "\u2581"


@dataclass(frozen=True)
class Vocabulary:
    """A wrapper around a Hugging Face or SentencePiece tokenizer.

    Attributes:
        model: the underlying tokenizer.
        spellings: the bytes of each token, indexed by token id.
        ranked: an equivalent ``tiktoken`` encoding, which is several times faster. Set only if its ids match.
    """

    model: Tokenizer | SentencePieceProcessor
    spellings: pa.BinaryArray
    ranked: Encoding | None = None

    @classmethod
    def load(cls, file: str, base_dir: str | None = None) -> Vocabulary:
        """Load a byte-level ``tokenizers`` JSON file or a SentencePiece model on the submitting machine.

        Relative paths are resolved against ``base_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
        """
        path = (
            file
            if Path(file).is_absolute()
            else str(Path(base_dir or os.environ["TOKENIZER_DIR"], file))
        )
        if path.endswith(".json"):
            model = Tokenizer.from_file(path)
            tokens = (
                model.id_to_token(token_id) or ""
                for token_id in range(max(model.get_vocab().values()) + 1)
            )
            token_bytes = [
                token.translate(_CODE_POINT_TO_BYTE).encode("latin-1", errors="replace")
                for token in tokens
            ]
            return cls(
                model,
                pa.array(token_bytes, pa.binary()),
                _to_tiktoken(model, token_bytes),
            )
        model = SentencePieceProcessor(model_file=path)
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
        return cls(model, pa.array(token_bytes, pa.binary()))

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text, prefixed with a space, as token ids.

        No special tokens are added, and special-token strings in the input are encoded as plain text.
        """
        if isinstance(self.model, SentencePieceProcessor):
            return np.array(self.model.encode(text), np.int32)
        if (
            self.ranked
            and len(text) <= _MAX_TIKTOKEN_LENGTH
            and not _UNSTABLE_CHAR_PATTERN.search(text)
        ):
            return np.array(self.ranked.encode_ordinary(f" {text}"), np.int32)
        # Set this here because it is lost when the tokenizer is serialized to an executor.
        self.model.encode_special_tokens = True
        return np.array(
            self.model.encode(f" {text}", add_special_tokens=False).ids, np.int32
        )


def _to_tiktoken(model: Tokenizer, token_bytes: list[bytes]) -> Encoding | None:
    """Convert a plain byte-level BPE tokenizer to ``tiktoken``, or return ``None`` if the ids could differ.

    ``tiktoken`` merges any adjacent pair that forms a token, whereas a merge list allows only the listed pairs.
    The two are equivalent if ids increase in merge order and every token encodes to itself, because no other
    pair can then produce that token.
    """
    config = json.loads(model.to_str())
    bpe = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [config[name] for name in ("normalizer", "truncation", "padding")]
    options += [
        bpe.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        pre_tokenizer.get("add_prefix_space"),
        *(not token["special"] for token in config["added_tokens"]),
    ]
    if any(options) or (
        bpe["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        return None
    merge_ids = [bpe["vocab"][left + right] for left, right in bpe["merges"]]
    ids = [*(bpe["vocab"].get(chr(code)) for code in _CODE_POINT_TO_BYTE), *merge_ids]
    tokenize = model.model.tokenize
    if (
        None in ids
        or merge_ids != sorted(set(merge_ids))
        or any(len(tokenize(model.id_to_token(i))) > 1 for i in merge_ids)
    ):
        return None
    return Encoding(
        "ranked",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks={token_bytes[i]: i for i in ids},
        special_tokens={},
    )
