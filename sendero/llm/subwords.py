"""SentencePiece merge encoding by a prefix table, and decoding.

For every prefix of a word the last token of its encoding is unique: it is the token
ending there whose predecessor, the last token of what stands before it, does not merge
with it in another way. An automaton gives the tokens that end at each place, a small
memory of token pairs tells which can stand side by side, and the ids are read off the
table backwards. Words are encoded once each and remembered within bounds.

Null and empty texts have no tokens but the begin and end ids.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .packing import BoundedCache

GAP = "▁"  # stands for a space in the vocabulary
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u1e00-\u1eff"
# Used when no piece of the vocabulary joins Latin letters with anything else, which loading checks.
_BY_SCRIPT = re.compile(f"{GAP}*(?:[{_LATIN}]+|[^{_LATIN}{GAP}]+)|{GAP}+")
_BY_GAP = re.compile(f"{GAP}*[^{GAP}]+|{GAP}+")
_NEVER = float("-inf")
codecs.register_error("replace_each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceTable:
    """A merge-type SentencePiece vocabulary with identity normalisation and byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bos, self.eos = model.bos_id(), model.eos_id()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes_of = {int(names[i][3:5], 16): i for i in range(len(names)) if model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(names) if not special(i) and not model.is_byte(i)}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        self.names = names
        self.surface = [b"" if special(i) else p.replace(GAP, " ").encode() for i, p in enumerate(names)]
        self.surface[model.unk_id()] = b" \xe2\x81\x87 "
        for value, i in self.bytes_of.items():
            self.surface[i] = bytes([value])
        self.splitter = _BY_SCRIPT if all(len(_BY_SCRIPT.findall(p)) == 1 for p in self.ids) else _BY_GAP
        self.single = {p for p in self.ids if len(p) == 1}
        self.edges: dict[int, tuple[list[tuple[str, float]], list[tuple[str, float]]] | None] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            parts, steps = self._merge_steps(piece)
            if parts == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, (i, len(piece)))
                self.edges[i] = self._edges(piece, steps)
        self.automaton.make_automaton()
        self.fits = BoundedCache(self._fits, size=1_000_000)
        self.known = BoundedCache(lambda word: array("I", self.encode_word(word)).tobytes())

    def _merge_steps(self, text: str) -> tuple[list[str], list[tuple[float, str, bool, bool]]]:
        """Merge neighbours by falling score, the leftmost of equals first: the definition itself.

        Also returns each merge: its score, its piece, and whether that stood first or last.
        """
        parts, steps = list(text), []
        while len(parts) > 1:
            scores = [self.score.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            top = max(scores)
            if top == _NEVER:
                break
            k = scores.index(top)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            steps.append((top, parts[k], k == 0, k == len(parts) - 1))
        return parts, steps

    def merge(self, text: str) -> list[str]:
        """The pieces that the same merges leave, found with a heap, so that long runs of one character take no time either."""
        parts, n = list(text), len(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        open_ = [(-self.score[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
        heapify(open_)
        while open_:
            _, i, piece = heappop(open_)
            j = after[i]
            if j >= n or parts[i] + parts[j] != piece:  # one of the two has merged with another since
                continue
            parts[i], parts[j], after[i] = piece, "", after[j]
            if after[j] < n:
                before[after[j]] = i
            after[j] = n
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (joined := parts[left] + parts[right]) in self.score:
                    heappush(open_, (-self.score[joined], left, joined))
        return [part for part in parts if part]

    @staticmethod
    def _edges(piece: str, steps: list[tuple[float, str, bool, bool]]) -> tuple[list, list] | None:
        """What stands at a token's left and right end while it is merged, with the score that ends each state.

        None if its merges do not come in falling order, so that scores do not tell their time.
        """
        scores = [s[0] for s in steps]
        if scores != sorted(scores, reverse=True):
            return None
        sides = []
        for side, start in ((2, piece[0]), (3, piece[-1])):
            states, now = [], start
            for step in steps:
                if step[side]:
                    states.append((now, step[0]))
                    now = step[1]
            sides.append([*states, (now, _NEVER)])
        return sides[0], sides[1]

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens stay apart when their joint text is merged."""
        left, right = self.edges[pair[0]], self.edges[pair[1]]
        if left is None or right is None:
            names = [self.names[pair[0]], self.names[pair[1]]]
            return self.merge("".join(names)) == names
        ends, starts, i, j = left[1], right[0], 0, 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            across = self.score.get(a + b, _NEVER)
            if across > a_until and across >= b_until and across > _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until >= b_until:  # of equal scores the left merge comes first
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of a stretch of text that no token crosses."""
        if not self.single.issuperset(word):
            out: list[int] = []
            for known, char in re.findall(f"([{re.escape(''.join(self.single & set(word)))}]+)|(.)", word, re.S) \
                    if self.single & set(word) else [("", c) for c in word]:
                out += self.encode_word(known) if known else [self.bytes_of[b] for b in char.encode()]
            return out
        if GAP + GAP in word:  # runs of gaps have equal scores, which only merging in place settles
            return [self.ids[p] for p in self.merge(word)]
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        fits = self.fits
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                before = last[end - length]
                if end == length or before is not None and fits[before[0], token]:
                    last[end] = (token, length)
        out, at = [], len(word)
        while at:
            token, length = last[at]
            out.append(token)
            at -= length
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers, with begin and end ids."""
        words = self.splitter.findall(GAP + text.replace(" ", GAP)) if text else []
        return b"".join([self._id(self.bos), *map(self.known.__getitem__, words), self._id(self.eos)])

    @staticmethod
    def _id(i: int) -> bytes:
        return array("I", [i]).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, without the gap that encoding puts before the first word.

        Byte tokens that form no valid character give a replacement character for each byte.
        """
        numbers = memoryview(ids).cast("I").tolist()
        text = b"".join(map(self.surface.__getitem__, numbers)).decode("utf-8", "replace_each_byte")
        first = next((i for i in numbers if self.surface[i]), self.eos)
        return text[1:] if self.names[first].startswith(GAP) else text


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    return PieceTable(path)


def encode_documents(docs: DataFrame, model: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``ids`` (binary, 32-bit little-endian) and ``decoded``."""
    ship_package()
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [table.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(table.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(run, "doc_id long, ids binary, decoded string"))


def encoding_digests(docs: DataFrame) -> DataFrame:
    """Token count of every document with SHA-256 digests of its ids and of its decoded text."""
    return encode_documents(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
