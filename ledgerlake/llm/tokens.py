"""Token ids of whole texts, word by word, equal to what the tokenizers library gives.

Text repeats its words, so the ids of a word are kept once they are known.  A word
is a stretch that the tokenizer never joins with its neighbours: what stands between
white space and, where the tokenizer keeps white space, the space before it.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID = np.dtype("<u4")
KEPT_WORDS = 500_000
# The split pattern of the rank files' vocabularies.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# White space too long for the pattern's look-ahead.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")

# Letters that normalisation leaves alone but for their case, then marks that form one token group.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:]*)")
# A single space between other white space: cutting there could split the run's token.
_SPACE_IN_RUN = re.compile(r"[^\S ] [^\S ]")
# Separators that count as white space in Python but not in tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, the others for U+0100 onwards.
    """
    itself = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in itself else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts with one tokenizer file; ids come as little-endian unsigned 32-bit bytes.

    ``spaced``: the tokenizer keeps white space (byte-level BPE); otherwise it drops it
    and lower-cases.  ``table`` holds ids of known words; other words are encoded where
    they occur and kept until ``KEPT_WORDS`` have gathered.
    """

    def __init__(self, path: str, spaced: bool, kept: int = KEPT_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spaced = spaced
        self.kept = kept
        self.table: dict[str, bytes] = {}
        self.groups: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.letters = dict(enumerate(byte_letters()))

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def _plain(self, word: str, lead: str) -> bytes:
        """One group of letters or marks, which the model can take as it is."""
        key = lead + word
        ids = self.table.get(key) or self.groups.get(key)
        if ids is None:
            spelled = key if key.isascii() and not lead else key.encode().decode("latin-1").translate(self.letters)
            found = [t.id for t in self.model.tokenize(spelled)]
            ids = self.groups[key] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def word(self, word: str) -> bytes:
        """Ids of ``word``; with ``spaced``, it starts with its space."""
        if word in self.table:
            return self.table[word]
        lead, bare = (" ", word[1:]) if self.spaced and word[:1] == " " else ("", word)
        plain = _PLAIN.fullmatch(bare)
        if not plain:
            return self.whole(word)
        letters, marks = plain.groups()
        ids = self._plain(letters if self.spaced else letters.lower(), lead)
        return ids + self._plain(marks, "") if marks else ids

    def _looked_up(self, words: list[str], lead: str = "") -> bytes:
        """Ids of all ``words``, each with ``lead`` before it; one encoder's spaced words always have it."""
        known = self.words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) + len(self.groups) > self.kept:
                known.clear()
                self.groups.clear()
            for w in words:
                if w not in known:
                    known[w] = self.word(lead + w)
            return b"".join([known[w] for w in words])

    def encode(self, text: str) -> bytes:
        if _SEPARATORS.search(text):
            return self.whole(text)
        if not self.spaced:
            return self._looked_up(text.split())
        first, *rest = text.split(" ")
        if "" in rest or _SPACE_IN_RUN.search(text):
            return b"".join([self.word(w) for w in re.findall(r"\s*\S+|\s+", text)])
        return (self.word(first) if first else b"") + self._looked_up(rest, " ")


class RankEncoder:
    """Encodes texts with a file of byte-level BPE ranks; all of a text counts as ordinary text.

    Nothing that a text spells out becomes a special token, so ids outside the file
    are free to mark ends.  Ids come as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        # A run of white space is a token group of its own, without its last sign where text follows.
        cuts = [at for m in _LONG_SPACE.finditer(text) for at in (m.start(), m.end() - (m.end() < len(text)))]
        parts = [text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)])] if cuts else [text]
        return b"".join(np.array(self.encoding.encode_ordinary(p), ID).tobytes() for p in parts)


@cache
def rank_encoder(path: str) -> RankEncoder:
    """This process's encoder for a file of ranks."""
    return RankEncoder(path)


_ENCODERS: dict[tuple[str, bool], WordEncoder] = {}


def encoder(path: str, spaced: bool, kept: int = KEPT_WORDS) -> WordEncoder:
    """This process's encoder for a tokenizer file, so that known words outlive a task."""
    if (path, spaced) not in _ENCODERS:
        _ENCODERS[path, spaced] = WordEncoder(path, spaced, kept)
    return _ENCODERS[path, spaced]
