"""Token counts that follow edits without counting whole texts again.

Each document keeps a segment tree. A leaf holds a run of pre-tokens, a node the characters
and tokens below it. An edit re-encodes only the leaves that it touches, with a leaf beside
them if the edit's new ends could merge with it, and updates the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.tokenizer import WordTokenizer, tokenizer

LEAF_CHARS = 400
# Places that no token spans, whatever stands around them: before a space and a visible
# character, between a line end and a visible character, between a letter and a full stop or comma.
CUT = re.compile(r"(?= \S)|(?<=\n)(?=\S)|(?<=[^\W\d_])(?=[.,;:!?。，、；：！？])")
Edit = tuple[int, int, str]  # start, end and replacement, in characters of the text before any edit


class TokenTree:
    """Leaves with their texts; ``chars`` and ``tokens`` hold sums, node i above 2i and 2i + 1."""

    def __init__(self, text: str, coder: WordTokenizer):
        self.coder = coder
        cuts = [0]
        while cut := CUT.search(text, cuts[-1] + LEAF_CHARS):
            cuts.append(cut.start())
        self.leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = np.zeros((2, 2 * self.size), np.int64)
        self.chars[self.size:self.size + len(self.leaves)] = [len(leaf) for leaf in self.leaves]
        self.tokens[self.size:self.size + len(self.leaves)] = [coder.count(leaf) for leaf in self.leaves]
        for node in (self.chars, self.tokens):
            size = self.size
            while size > 1:
                node[size // 2:size] = node[size:2 * size].reshape(-1, 2).sum(1)
                size //= 2
        self.encoded = 0

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and how many characters are before that leaf."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if char >= before + self.chars[node]:
                before += int(self.chars[node])
                node += 1
        return min(node - self.size, len(self.leaves) - 1), before

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        length = int(self.chars[1])
        if not 0 <= start <= end <= length:
            raise ValueError(f"no characters {start} to {end} in a text of {length}")
        if length == 0:
            self._set(0, new)
            return
        first, before = self._leaf_at(min(start, length - 1))
        last = self._leaf_at(max(min(end, length) - 1, start if start < length else length - 1))[0]
        touched = "".join(self.leaves[first:last + 1])
        changed = touched[:start - before] + new + touched[end - before:]
        while first > 0 and not _parted(self.leaves[first - 1], changed):
            first -= 1
            changed = self.leaves[first] + changed
        while last + 1 < len(self.leaves) and not _parted(changed, self.leaves[last + 1]):
            last += 1
            changed += self.leaves[last]
        self._set(first, changed)
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "")

    def _set(self, leaf: int, text: str) -> None:
        node = self.size + leaf
        self.leaves[leaf] = text
        chars, tokens = len(text) - self.chars[node], self.coder.count(text) - self.tokens[node]
        self.encoded += len(text)
        while node:
            self.chars[node] += chars
            self.tokens[node] += tokens
            node //= 2


def _parted(left: str, right: str) -> bool:
    """Whether no token can span the place between two texts."""
    return bool(left and right and CUT.match(left[-1] + right[:2], 1))


def joined(edits: Iterable[Edit], text: str) -> list[Edit]:
    """The same edits in order, those close to each other as one, so that no leaf is encoded for each of them."""
    found: list[tuple[int, int, list[str]]] = []
    for start, end, new in sorted(edits):
        if found and start - found[-1][1] < LEAF_CHARS and end - found[-1][0] < 4 * LEAF_CHARS:
            first, before, parts = found[-1]
            found[-1] = (first, end, parts)
            parts += [text[before:start], new]
        else:
            found.append((start, end, [new]))
    return [(start, end, "".join(parts)) for start, end, parts in found]


def repeated_lines(text: str) -> Iterator[Edit]:
    """Edits that take out every line that stood before in the same text, with its line end."""
    seen, at = set(), 0
    for line in text.splitlines(keepends=True):
        key = line.strip()
        if key and key in seen:
            yield at, at + len(line), ""
        seen.add(key)
        at += len(line)


def edited_counts(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                  edits: Callable[[str], Iterable[Edit]] = repeated_lines) -> DataFrame:
    """Tokens of each text before and after its edits.

    ``edits`` gives a text's edits, which don't overlap. Returns one row per input row: ``id``,
    ``tokens``, ``edits``, ``tokens_after`` and ``chars_encoded``, the characters coded anew.
    Null and empty texts have no tokens; repeated rows are counted each on its own; other
    columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(tokenizer_dir)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                tree = TokenTree(text, coder)
                before, changes = tree.total, list(edits(text))
                for change in reversed(joined(changes, text)):  # from the end, so that earlier positions keep
                    tree.replace(*change)
                rows.append((before, len(changes), tree.total, tree.encoded))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch["id"], *columns],
                                             ["id", "tokens", "edits", "tokens_after", "chars_encoded"])

    schema = "id long, tokens long, edits long, tokens_after long, chars_encoded long"
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(work, schema)
