"""Byte-level BPE token ids of whole texts, at corpus speed.

A byte-level BPE tokenizer always starts a new pre-token at a space that is
followed by a visible character.  A text can therefore be cut there, and the
ids of each unit between two cuts can be kept and used again.  Tokenizer
files of any other kind are read too; their texts are encoded in one go.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

#: The pre-token rule of byte-level BPE vocabularies.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Below this character all Unicode versions agree on letters and digits.
COMMON_END = "\u0530"

#: Units kept in memory per Python worker; about 200 bytes each.
MEMO_UNITS = 250_000

_CUT = re.compile(r" (?=\S)")

#: Where a space is no cut: before white space and at the end.
_NO_CUT = re.compile(r" (?!\S)")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary
    file: printable Latin-1 bytes stand for themselves, the others follow
    from U+0100 on."""
    own = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Encodes texts as the ``tokenizers`` library does, without special
    tokens around them.  Strings of added tokens inside a text become those
    tokens, which is the library's default."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocab_size = self.tokenizer.get_vocab_size()
        self.added = [t["content"] for t in spec.get("added_tokens") or []]
        before = spec.get("pre_tokenizer") or {}
        self.cuttable = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space", True)
            and not spec.get("normalizer")
            and not any(t.get("lstrip") or t.get("rstrip") for t in spec.get("added_tokens") or [])
        )
        self._ranked = self._ranks(spec) if self.cuttable else None

    def _ranks(self, spec: dict) -> tiktoken.Encoding | None:
        """The same vocabulary as merge ranks, if its ids are its ranks."""
        model, letters = spec["model"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        if any(model["vocab"].get(a + b) != 256 + k for k, (a, b) in enumerate(merges)):
            return None
        ranks = {
            bytes(letters[c] for c in token): rank
            for token, rank in model["vocab"].items()
            if token not in self.added
        }
        return tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if self._ranked and text and max(text) < COMMON_END and not any(a in text for a in self.added):
            return self._ranked.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class UnitMemo(dict):
    """What ``value`` gives for each unit with its leading space."""

    def __init__(self, value: Callable[[str], object], limit: int = MEMO_UNITS):
        super().__init__()
        self.value, self.limit = value, limit

    def __missing__(self, unit: str):
        if len(self) >= self.limit:
            self.clear()
        found = self[unit] = self.value(" " + unit)
        return found


def over_units(bpe: ByteBpe, memo: UnitMemo, text: str) -> list:
    """``memo.value`` of the text's parts, in order."""
    if not bpe.cuttable:
        return [memo.value(text)]
    if _NO_CUT.search(text):
        if any(a in text for a in bpe.added):
            return [memo.value(text)]
        first, *rest = _CUT.split(text)
    else:
        first, *rest = text.split(" ")
    return [memo.value(first), *map(memo.__getitem__, rest)]


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per Python worker and file."""
    return ByteBpe(path)


@functools.lru_cache(maxsize=2)
def _id_memo(path: str) -> UnitMemo:
    bpe = byte_bpe(path)
    return UnitMemo(lambda unit: np.array(bpe.ids(unit), "<u4").tobytes())


def id_bytes(path: str, text: str) -> bytes:
    """The text's token ids as little-endian unsigned 32-bit numbers."""
    return b"".join(over_units(byte_bpe(path), _id_memo(path), text))
