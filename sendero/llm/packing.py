"""Packing tokenized documents into fixed-length training sequences with little padding.

Each document is tokenized once and cut at multiples of the sequence length; only
the pieces' sizes and checksums travel. Pieces are dealt to groups at random, and
each group fills sequences by first-fit decreasing: a tournament tree over the free
room of the open sequences finds the first one that fits in logarithmic time.

Null texts are empty: such a document is its end token alone. Repeated rows are
packed as often as they occur, and an empty table gives no sequences.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import cut_lineage, ship_package

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 4096
END_TOKEN = 0
LONG_BLANK = 10_000  # characters of white space in a row

# The split pattern that belongs to the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space. No token of the pattern above runs from other text into white space.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class BoundedCache(dict):
    """Remembers results for short keys; emptied when full, so memory stays bounded."""

    def __init__(self, compute: Callable[[str], object], size: int = 500_000, longest: int = 48):
        super().__init__()
        self.compute, self.size, self.longest = compute, size, longest

    def __missing__(self, key: str) -> object:
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> Callable[[str], bytes]:
    """Text to token ids as little-endian 32-bit integers, for a file of byte-level merge ranks.

    The tokens added to the vocabulary stand in the JSON file beside it; each is one id wherever a text holds it.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as tokenizer:
        whole = tokenizer.read()
    added = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.loads(whole)["added_tokens"]}

    @lru_cache(maxsize=1)
    def patient() -> Tokenizer:
        return Tokenizer.from_str(whole)

    def ids(chunk: str) -> bytes:
        if chunk[:LONG_BLANK].isspace() and len(chunk) >= LONG_BLANK:  # the split pattern would run out of stack
            return array("I", patient().encode(chunk, add_special_tokens=False).ids).tobytes()
        return array("I", encode(chunk)).tobytes()

    known = BoundedCache(ids)
    split = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})").split
    return lambda text: b"".join(added.get(part) or b"".join(map(known.__getitem__, _CHUNK.findall(part))) for part in split(text))


def _pieces(vocabulary: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_level_encoder(vocabulary), array("I", [END_TOKEN]).tobytes()
        for batch in batches:
            out: list[list[int | None]] = [[], [], [], [], []]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encode(text.as_py() or "") + end)
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start:4 * (start + size)]
                    for column, value in zip(out, (doc_id, start, len(part) // 4, zlib.crc32(part), total)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def tokenized_pieces(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document's ids, with an end token behind them, into pieces of at most one sequence."""
    ship_package()
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_pieces(vocabulary, sequence_tokens), PIECE_SCHEMA))


class RoomTree:
    """Free room of up to ``n`` sequences in a tournament tree; inner nodes hold the larger child."""

    def __init__(self, n: int, room: int):
        self.width = 1 << max(0, n - 1).bit_length()
        self.most = [room] * (2 * self.width)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first sequence with room for it; returns the sequence and its room before."""
        most, node = self.most, 1
        while node < self.width:
            node *= 2
            if most[node] < size:
                node += 1
        before = most[node]
        most[node] = before - size
        at = node
        while at > 1:
            at //= 2
            larger = max(most[2 * at], most[2 * at + 1])
            if most[at] == larger:
                break
            most[at] = larger
        return node - self.width, before


def first_fit_decreasing(sizes: list[int], room: int) -> list[tuple[int, int]]:
    """The sequence and offset of each piece; larger pieces are placed first, ties in their order."""
    tree, out = RoomTree(len(sizes), room), [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        sequence, before = tree.place(sizes[i])
        out[i] = (sequence, room - before)
    return out


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES,
                seed: int = 17) -> DataFrame:
    """Give every piece a sequence and an offset; sequences of different groups have different ids."""
    pieces = cut_lineage(pieces.withColumn("packing_row", F.monotonically_increasing_id()))
    groups = max(1, -(-pieces.count() // group_pieces))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("packing_row", "ascending")])
        placed = first_fit_decreasing(table["length"].to_pylist(), sequence_tokens)
        base = table["packing_group"][0].as_py() << 32
        return (table.drop_columns(["packing_group", "packing_row"])
                .append_column("sequence_id", pa.array([base + s for s, _ in placed], pa.int64()))
                .append_column("offset", pa.array([o for _, o in placed], pa.int64())))

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("packing_row", F.lit(seed)), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(fill, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize and pack a table of documents."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(tokenized_pieces(docs, vocabulary))
