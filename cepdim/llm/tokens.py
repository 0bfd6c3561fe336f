"""Token ids of whole texts by a public vocabulary, with the ids of words cached."""

from __future__ import annotations

import functools
import os
import re
import struct

# Words, and parts of words, kept with their ids per worker; each store starts anew beyond this.
CACHED_WORDS = 400_000

# Latin letters, digits and ASCII punctuation without the apostrophe. In words made of
# these, every run of letters, every digit and every run of punctuation is a token group.
_LETTERS = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PLAIN = re.compile(f"[{_LETTERS}!-&(-~]+")
_GROUPS = re.compile(f"[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")

# Byte-level vocabularies write each byte as a visible character: itself where
# Latin-1 has a visible one, else the next unused character from 256 on.
_HIDDEN = {b: 256 + 33 + i for i, b in enumerate([*range(127, 161), 173])}


class _Store(dict):
    def keep(self, key, ids: list[int]) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[key] = out = struct.pack(f"<{len(ids)}I", *ids)
        return out


class _GroupIds(_Store):
    """Ids of one token group, straight from the merge rules."""

    def __init__(self, model):
        self.model = model

    def __missing__(self, group: str) -> bytes:
        visible = group
        if not group.isascii():
            visible = group.encode().decode("latin-1").translate(_HIDDEN)
        return self.keep(group, [t.id for t in self.model.tokenize(visible)])


class _WordIds(_Store):
    """Ids of words, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.groups = _GroupIds(self.tokenizer.model)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN.fullmatch(text) and not self.special.search(text):
            groups = self.groups
            ids = b"".join([groups[g] for g in _GROUPS.findall(text.lower())])
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
            return ids
        return self.keep(word, self.tokenizer.encode(text, add_special_tokens=False).ids)


_word_ids = functools.cache(_WordIds)


def vocabulary_file(path: str | None) -> str:
    """``path``, or the default vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_bytes(text: str | None, vocabulary: str, end: int) -> bytes:
    """A document's token ids and the closing id ``end``, four bytes each.

    The vocabulary drops white space and never merges across it, so the ids of
    a text are those of its words.
    """
    ids = _word_ids(vocabulary)
    return b"".join([ids[w] for w in (text or "").encode().split()]) + struct.pack("<I", end)
