"""Token ids of whole texts, and token counts that are remembered for each word."""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array

import tiktoken

# How byte-level BPE cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# One token of the vocabulary that is no merge of bytes. Texts that hold it word for word get its id.
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
# White space as PATTERN sees it, which leaves out four control characters that Python counts too.
SPACES = re.compile(r"[^\S\x1c-\x1f]+")
# Longer white space is encoded apart, since PATTERN fails on runs of several 100,000 characters.
_LONG_SPACES = 10_000
# No token spans a space that is followed by a visible character, so words can be counted one by one.
WORD_START = re.compile(r" (?=\S)")
_CACHED_WORDS = 1_000_000
_CACHED_CHARS = 32


class WordTokenizer:
    """Token ids of texts, and token counts of words with a bounded memory of words."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(RANKS_FILE, pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: END_OF_TEXT_ID})
        self.space_encoding = tiktoken.Encoding(RANKS_FILE + "-spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self._counts = _Memory(lambda word: len(self.ordinary(word)))

    def ids(self, text: str) -> array:
        """All token ids as unsigned 32-bit numbers."""
        try:
            return array("I", self.encoding.encode(text, allowed_special="all"))
        except ValueError:  # white space too long for the pattern
            first, *rest = text.split(END_OF_TEXT)
            found = array("I", self.ordinary(first))
            for part in rest:
                found.append(END_OF_TEXT_ID)
                found.extend(self.ordinary(part))
            return found

    def ordinary(self, text: str) -> list[int]:
        """Token ids of a text in which ``END_OF_TEXT`` has no meaning of its own."""
        encode = functools.partial(self.encoding.encode, disallowed_special=())
        try:
            return encode(text)
        except ValueError:
            found, at = [], 0
            for run in SPACES.finditer(text):
                if run.end() - run.start() > _LONG_SPACES:
                    # The last space belongs to what follows.
                    end = run.end() - (run.end() < len(text))
                    found += encode(text[at:run.start()]) + self.space_encoding.encode(text[run.start():end])
                    at = end
            return found + encode(text[at:])

    def count(self, text: str) -> int:
        first, *rest = WORD_START.split(text)
        return len(self.ordinary(first)) + sum(self.counts(rest))

    def counts(self, words: list[str]) -> list[int]:
        """Tokens of each word, which stands behind a space."""
        return list(map(self._counts.__getitem__, words))


class _Memory(dict):
    """What ``work`` makes of a word with its leading space; starts anew when full."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, word):
        value = self.work(" " + word)
        if len(word) <= _CACHED_CHARS:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


@functools.cache
def tokenizer(folder: str) -> WordTokenizer:
    """One tokenizer for each Python process."""
    return WordTokenizer(folder)
