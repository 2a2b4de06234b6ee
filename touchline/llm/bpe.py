"""Token ids of texts from a tokenizer file, as the ``tokenizers`` library gives
them.

For a byte-level BPE file whose ids follow its merges, texts of Latin, Greek
and Cyrillic script go to ``tiktoken``, which merges by the same ranks several
times faster. Texts with other characters or with special tokens, and all texts
of other files, go to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: From this character on the two libraries may class letters and digits differently.
UNSURE = re.compile("[԰-\U0010ffff]")
#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, which tasks receive instead of a path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def splits_by_pattern(definition: dict) -> bool:
    """Whether texts are split by ``SPLIT`` and nothing else changes them."""
    split = definition.get("pre_tokenizer") or {}
    changes = any(definition.get(k) for k in ("normalizer", "truncation", "padding"))
    wide = any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in definition.get("added_tokens", []))
    return split.get("type") == "ByteLevel" and split.get("use_regex", True) and not (split.get("add_prefix_space") or changes or wide)


def merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Token bytes to id, or None where ids don't follow the merges.

    Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    as_byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"].get(m) for m in merged]
    if ids != list(range(len(as_byte), len(as_byte) + len(merged))):
        return None
    return {bytes(as_byte[c] for c in t): model["vocab"][t] for t in [*as_byte, *merged]}


class Encoder:
    """Encodes whole texts without adding special tokens."""

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        definition = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content)
        self.special = [t["content"] for t in definition.get("added_tokens", [])]
        self.by_pattern = splits_by_pattern(definition)
        self.quick = None
        if self.by_pattern and (ranks := merge_ranks(definition["model"])):
            import tiktoken

            self.quick = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if self.quick is None or UNSURE.search(text) or any(s in text for s in self.special):
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self.quick.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def count(self, text: str) -> int:
        return len(self.ids(text))


@lru_cache(maxsize=1)
def shared_encoder(content: str) -> Encoder:
    """The encoder of a tokenizer file's content, made once in each worker."""
    return Encoder(content)
