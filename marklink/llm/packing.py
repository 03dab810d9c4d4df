"""Pack tokenised documents into training sequences of one length, with little padding.

Each partition packs its own documents in one pass and keeps a fixed number of
open sequences, so memory doesn't grow with the data and nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 64
SEPARATOR = 0

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


@cache
def encoding(ranks_file: str):
    """The tokenizer of a file of ranked byte strings, with its end-of-text token."""
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@cache
def patient_tokenizer(ranks_file: str):
    """The same tokenizer from the JSON file beside the ranks: slower, but it takes any text."""
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")


def token_ids(ranks_file: str, text: str | None) -> np.ndarray:
    """A text's token ids, then the separator; a null text is only the separator."""
    try:
        ids = encoding(ranks_file).encode(text, allowed_special="all") if text else []
    except ValueError:  # a run of blanks too long for its pattern
        ids = patient_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids
    return np.array([*ids, SEPARATOR], "<u4")


class Packer:
    """Open sequences of one partition; ``place`` and ``finish`` yield finished ones as lists of pieces.

    A piece is ``(doc_id, start, ids, doc_tokens)``.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS, keep_open: int = OPEN_SEQUENCES):
        self.size, self.keep_open = size, keep_open
        self.free: list[tuple[int, int]] = []  # (free tokens, key), fullest first
        self.open: dict[int, list[tuple]] = {}
        self.keys = count()

    def place(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Cut off full sequences; put the rest where it leaves the least room.

        If it fits nowhere and all sequences are in use, the fullest is finished.
        """
        whole = len(ids) // self.size * self.size
        for at in range(0, whole, self.size):
            yield [(doc_id, at, ids[at:at + self.size], len(ids))]
        rest = len(ids) - whole
        if not rest:
            return
        at = bisect_left(self.free, (rest, -1))
        if at < len(self.free):
            room, key = self.free.pop(at)
        else:
            if len(self.free) == self.keep_open:
                yield self.open.pop(self.free.pop(0)[1])
            room, key = self.size, next(self.keys)
        self.open.setdefault(key, []).append((doc_id, whole, ids[whole:], len(ids)))
        if room > rest:
            insort(self.free, (room - rest, key))
        else:
            yield self.open.pop(key)

    def finish(self) -> Iterator[list[tuple]]:
        """Merge what is still open into full sequences and a few whose lengths are powers of two."""
        left = [piece for _, key in self.free for piece in self.open[key]]
        tokens = sum(len(ids) for _, _, ids, _ in left)
        now: list[tuple] = []
        room = self._next_length(tokens)
        for doc_id, start, ids, total in left:
            while len(ids):
                now.append((doc_id, start, ids[:room], total))
                taken = len(now[-1][2])
                start, ids, room, tokens = start + taken, ids[taken:], room - taken, tokens - taken
                if not room:
                    yield now
                    now, room = [], self._next_length(tokens)

    def _next_length(self, tokens: int) -> int:
        return self.size if tokens >= self.size else 1 << max(tokens.bit_length() - 1, 0)


def pack_documents(documents: DataFrame, ranks_file: str | None = None, size: int = SEQUENCE_TOKENS,
                   keep_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Place every token of every document in a training sequence.

    ``documents`` holds ``doc_id, text``; other columns are ignored.
    ``ranks_file`` is a vocabulary that every executor can open (by default the
    50k byte-level one in the folder ``TOKENIZER_DIR``). Returns one row per
    piece of a document: ``doc_id, start`` (the document's tokens before it),
    ``length, doc_tokens`` (with the separator), ``sequence_id, offset`` (its
    place there) and ``ids`` (little-endian unsigned 32-bit numbers). A
    null or empty text is one separator; repeated documents are packed each time.
    Sequences hold ``size`` tokens; a shorter one is to be padded unless its length is a power of two.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def table(sequences: list[tuple[list[tuple], int]]) -> pa.RecordBatch:
        rows = []
        for pieces, sequence in sequences:
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                offset += len(ids)
        columns = list(zip(*rows)) or [[]] * 7
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, keep_open)
        numbers = count(TaskContext.get().partitionId() << 40)
        ready: list[tuple[list[tuple], int]] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ready += zip(packer.place(doc_id.as_py(), token_ids(ranks_file, text.as_py())), numbers)
                if len(ready) >= 1000:
                    yield table(ready)
                    ready = []
        yield table([*ready, *zip(packer.finish(), numbers)])

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
