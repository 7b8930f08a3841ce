"""Packing of documents into training sequences by the online sum-of-squares rule."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, padded_length long")

# Word pattern of the byte-level tokenizer.  Its branch for runs of white space needs a
# look-ahead, which slows matching; texts without such runs split the same way without it.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_RUN = re.compile(r"\s\s")


def byte_bpe_encoder(tokenizer_json: str):
    """A function from text to ids for the byte-level BPE tokenizer given as its JSON text.

    In such files a merge's rank is the order of the merged token's id, so the vocabulary
    alone defines the tokenizer.  Special tokens in a text are read as ordinary text.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    special = {t["content"] for t in spec.get("added_tokens", ())}
    # Printable bytes stand for themselves; the others are shifted behind the first 256 letters.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    full = tiktoken.Encoding("full", pat_str=_WORDS + r"|\s+(?!\S)|\s+", mergeable_ranks=ranks,
                             special_tokens={})
    quick = tiktoken.Encoding("quick", pat_str=_WORDS + r"|\s+", mergeable_ranks=ranks,
                              special_tokens={})
    return lambda text: (full if _RUN.search(text) else quick).encode_ordinary(text)


class SumOfSquaresPacker:
    """Fills windows of ``size`` tokens, one document after the other.

    ``level[h]`` counts the partly filled windows that hold ``h`` tokens.  A piece of ``n``
    tokens goes to the level where the sum of the squared counts afterwards is smallest, which
    keeps windows of every level at hand, so that later pieces fill some of them exactly.
    ``add`` and ``close`` return finished windows as ``(padded length, pieces)``.
    """

    def __init__(self, size: int):
        self.size = size
        self.level = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple[int, list]]:
        """Place a document; each whole window's worth of a long one fills a window of its own."""
        size, whole = self.size, len(ids) - len(ids) % self.size
        for at in range(0, whole, size):
            yield size, [(doc, at, ids[at:at + size], len(ids))]
        n = len(ids) - whole
        if not n:
            return
        # Moving a window from level h to h + n changes the sum by 2 (level[h + n] - level[h] + 1);
        # a new window (h = 0) or a full one (h + n = size) leaves out its half.
        change = self.level[n:] - self.level[:size - n + 1] + 1.0
        change[0] = self.level[n] + 0.5
        change[-1] = 0.5 - self.level[size - n]
        change[1:][self.level[1:size - n + 1] == 0] = np.inf
        at = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals, the fullest
        window = self.open[at].pop() if at else []
        self.level[at] -= bool(at)
        window.append((doc, whole, ids[whole:], len(ids)))
        if at + n == size:
            yield size, window
        else:
            self.open[at + n].append(window)
            self.level[at + n] += 1

    def close(self) -> Iterator[tuple[int, list]]:
        """Empty the emptiest open windows into the fullest, cutting pieces where a window ends.

        At most one window is left partly filled; it is cut into sequences whose lengths are
        powers of two, so that nothing is padded.
        """
        pieces = [p for h in sorted(self.open, reverse=True) for w in self.open[h] for p in w]
        self.open.clear()
        self.level[:] = 0
        left = sum(len(p[2]) for p in pieces)
        pieces.reverse()
        while left:
            goal = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= goal
            window, room = [], goal
            while room:
                doc, start, ids, total = pieces.pop()
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:], total))
                    ids = ids[:room]
                window.append((doc, start, ids, total))
                room -= len(ids)
            yield goal, window


def pack(docs: DataFrame, tokenizer_json: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut and pack the tokens of ``docs`` ``(doc_id, text)`` into sequences of ``size``.

    One row per piece: its document, first token, length, CRC-32 of its ids (as little-endian
    32-bit), the document's token count with the closing ``end_id``, and its sequence and offset
    there.  Each task packs its own documents in one pass and holds only its partly filled
    windows; nothing is shuffled, and a repeated task gives the same rows again.

    Null or empty text: the closing id alone.  Null or repeated ``doc_id``: packed like any
    other row.  Other columns are ignored.  No documents: no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = byte_bpe_encoder(tokenizer_json), SumOfSquaresPacker(size)
        sequence = TaskContext.get().partitionId() << 40
        names = [c.split()[0] for c in SCHEMA.split(", ")]

        def rows(windows: Iterator[tuple[int, list]], out: list) -> None:
            nonlocal sequence
            for goal, pieces in windows:
                offset = 0
                for doc, start, ids, total in pieces:
                    out.append((doc, start, len(ids), zlib.crc32(ids), total, sequence, offset, goal))
                    offset += len(ids)
                sequence += 1

        def batch(out: list) -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for b in batches:
            out: list = []
            for doc, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                rows(packer.add(doc, np.array(ids, "<u4")), out)
            yield batch(out)
        out = []
        rows(packer.close(), out)
        yield batch(out)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()
