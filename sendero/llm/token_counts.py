"""Token counts by greedy longest match, in one pass over each word's bytes.

The vocabulary is a trie whose nodes know how many tokens come off and where reading
goes on when the next byte does not fit, so a word is counted without backing up and
without building its pieces. A word's last byte is a symbol of its own, because the
vocabulary tells word ends apart. Distinct words are counted once and remembered.

Null and empty texts count zero words and tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import ship_package
from .packing import BoundedCache

WORD = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")
WORD_END = "</w>"
_LAST = 256  # added to the byte that ends a word


def printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character; this undoes it.

    Printable Latin-1 characters stand for themselves, the other bytes follow from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class LongestMatchCounter:
    """Counts the tokens of words by greedy longest match over a fixed vocabulary."""

    def __init__(self, tokens: list[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for token in tokens:
            node = 0
            for symbol in token:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][symbol]
            whole[node] = True
        self.back: list[int] = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for symbol, node in self.next[parent].items():
                    deeper.append(node)
                    if whole[node]:
                        self.back[node], self.popped[node] = 0, 1
                        continue
                    at, popped = self.back[parent], self.popped[parent]
                    while at >= 0 and symbol not in self.next[at]:
                        popped += self.popped[at]
                        at = self.back[at]
                    self.back[node] = self.next[at][symbol] if at >= 0 else -1
                    self.popped[node] = popped
            level = deeper
        self.known = BoundedCache(lambda word: self.count(word.encode()))

    def count(self, word: bytes) -> int:
        """Tokens of one word; a word that the vocabulary cannot spell is one unknown token."""
        node = total = 0
        symbols = list(word)
        symbols[-1] += _LAST
        for symbol in symbols:
            while symbol not in self.next[node]:
                total += self.popped[node]
                node = self.back[node] if node else -1
                if node < 0:
                    return 1
            node = self.next[node][symbol]
        while node:
            total += self.popped[node]
            node = self.back[node]
            if node < 0:
                return 1
        return total


@lru_cache(maxsize=2)
def load_counter(path: str) -> LongestMatchCounter:
    """A counter over the vocabulary of a tokenizer file with word ends."""
    byte, tokens = printable_bytes(), []
    for token in Tokenizer.from_file(path).get_vocab(with_added_tokens=False):
        body = token.removesuffix(WORD_END)
        symbols = [byte[c] for c in body]
        if body != token:
            symbols[-1] += _LAST
        tokens.append(tuple(symbols))
    return LongestMatchCounter(tokens)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words and greedy longest-match tokens of every text, in lower case: ``doc_id, n_words, n_tokens``."""
    ship_package()
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_counter(vocabulary).known
        for batch in batches:
            words, tokens = [], []
            for value in batch.column(1):
                found = WORD.findall((value.as_py() or "").lower())
                words.append(len(found))
                tokens.append(sum(map(known.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(run, "doc_id long, n_words long, n_tokens long"))
