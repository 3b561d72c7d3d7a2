"""Pack tokenized documents into training sequences of a fixed length.

Bounded-space online packing. Each task keeps a fixed number of open windows and reads its
partition once. A piece goes to the open window that it fills best. If it fits none, the
fullest window is closed; a gap worth filling is first filled with the head of the piece.
At the end of the partition the windows still open are merged, so at most one sequence per
partition stays short. There is no shuffle, and a lost task gives the same sequences again.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestload.session import read_table

SEQUENCES = ("sequence_id bigint, ids binary, pieces array<struct<doc_id: bigint, start: bigint, "
             "length: bigint, doc_tokens: bigint, offset: bigint>>")
_PIECE = pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "offset")])
_ARROW = pa.schema([("sequence_id", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(_PIECE))])


SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""      # of byte-level BPE


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a `tokenizers` JSON file, for the faster tiktoken library.

    Gives the same ids, as the file numbers its tokens in the order of their merges. A special
    token that occurs in a text is that token.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    if (content.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or content.get("normalizer"):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    # The file writes a byte as its Latin-1 character, or from U+0100 on if that is not printable.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


_encodings: dict[str, tiktoken.Encoding] = {}


def token_ids(encoding: tiktoken.Encoding, path: str, text: str) -> np.ndarray:
    """The ids of a text. Runs of white space too long for the faster library go to `tokenizers`."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())
    except ValueError:
        return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, np.uint32)


class WindowPacker:
    """Open windows of one task; `add` and `finish` yield closed sequences as lists of pieces.

    A piece is (doc_id, start, ids, doc_tokens) with ids as a numpy array.
    """

    def __init__(self, length: int, open_windows: int, max_gap: int):
        self.length, self.max_gap = length, max_gap
        self.rooms = [(length, i) for i in range(open_windows)]     # sorted by free tokens
        self.pieces: list[list[tuple]] = [[] for _ in range(open_windows)]

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        start, total = 0, len(ids)
        while total - start >= self.length:
            yield [(doc_id, start, ids[start:start + self.length], total)]
            start += self.length
        while start < total:
            need = total - start
            at = bisect_left(self.rooms, (need, -1))
            if at < len(self.rooms):
                room, window = self.rooms.pop(at)
                self.pieces[window].append((doc_id, start, ids[start:], total))
                insort(self.rooms, (room - need, window))
                return
            room, window = self.rooms.pop(0)
            if room > self.max_gap:
                self.pieces[window].append((doc_id, start, ids[start:start + room], total))
                start += room
            yield self.pieces[window]
            self.pieces[window] = []
            insort(self.rooms, (self.length, window))

    def finish(self) -> Iterator[list[tuple]]:
        merged, used = [], 0
        for doc_id, start, ids, total in (p for window in self.pieces for p in window):
            while len(ids):
                part = ids[:self.length - used]
                merged.append((doc_id, start, part, total))
                used, start, ids = used + len(part), start + len(part), ids[len(part):]
                if used == self.length:
                    yield merged
                    merged, used = [], 0
        if merged:
            yield merged


def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0,
         open_windows: int = 64, max_gap: int = 8) -> DataFrame:
    """Sequences of at most `length` tokens that hold every token of `docs` (doc_id, text) once.

    Each document is its text's ids and then `end_id`; a null or empty text is `end_id`
    alone. Result: `sequence_id`, `ids` (little-endian 32-bit) and `pieces`, which say which
    tokens of which document lie where. Gaps of up to `max_gap` tokens are left for padding
    rather than filled with a fragment. Repeated rows are packed as often as they occur; null
    doc_ids stay null; other columns are ignored; an empty table gives no sequences.
    `tokenizer_path` must exist on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encodings:
            _encodings[tokenizer_path] = load_encoding(tokenizer_path)
        encoding = _encodings[tokenizer_path]
        packer = WindowPacker(length, open_windows, max_gap)
        next_id = TaskContext.get().partitionId() << 36
        end = np.array([end_id], "<u4")

        def closed() -> Iterator[list[tuple]]:
            for batch in batches:
                for lo in range(0, batch.num_rows, 256):
                    ids, texts = (c.to_pylist() for c in batch.slice(lo, 256).columns)
                    for doc_id, text in zip(ids, texts):
                        tokens = token_ids(encoding, tokenizer_path, text or "")
                        yield from packer.add(doc_id, np.concatenate([tokens, end]))
            yield from packer.finish()

        rows: list[tuple] = []
        for sequence in closed():
            offset, pieces = 0, []
            for doc_id, start, part, total in sequence:
                pieces.append((doc_id, start, len(part), total, offset))
                offset += len(part)
            rows.append((next_id, b"".join(p[2].tobytes() for p in sequence), pieces))
            next_id += 1
            if len(rows) == 1024:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, SEQUENCES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    flat = list(zip(*(p for r in rows for p in r[2])))
    pieces = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in flat], fields=list(_PIECE))
    ends = np.cumsum([0, *(len(r[2]) for r in rows)])
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)], schema=_ARROW)


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences, with the CRC-32 of its ids."""
    ids = F.expr("substring(ids, cast(piece.offset * 4 + 1 as int), cast(piece.length * 4 as int))")
    return (sequences.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
            .select("piece.doc_id", "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"),
                    "piece.doc_tokens", "sequence_id", "piece.offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return piece_digests(pack(read_table(spark, data_dir, "documents"), path))
