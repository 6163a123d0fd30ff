"""Count word pieces of texts without building the pieces.

A vocabulary cuts a word greedily: again and again the longest entry that the rest of the word
starts with. Doing this literally re-reads characters. Here the vocabulary is a trie whose nodes
have failure links: when no entry continues, the node says how many pieces are complete by then
and at which node the unfinished rest of the word stands, so each byte is read once and the cost
is linear in the text (the "LinMaxMatch" algorithm).

A word is a run of characters other than ASCII white space, with a space in front of it as in
byte-level vocabularies; entries are byte strings, one for each single byte among them.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsnap.llm.tables import read_table

#: Distinct words whose counts a task remembers before it starts afresh. Results don't depend on it.
REMEMBERED = 200_000


class PieceCounter:
    """Number of greedy longest-match pieces of a byte string."""

    def __init__(self, vocabulary: Iterable[bytes]):
        # Node 0 is the root. An edge is keyed by its node and byte in one number.
        edges: dict[int, int] = {}
        is_entry = [False]
        for entry in vocabulary:
            node = 0
            for byte in entry:
                node = edges.setdefault(node << 8 | byte, len(is_entry))
                if node == len(is_entry):
                    is_entry.append(False)
            is_entry[node] = True
        if missing := [b for b in range(256) if b not in edges or not is_entry[edges[b]]]:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes, first {missing[0]}")
        self.edges = edges
        self.fail = [0] * len(is_entry)
        self.popped = [0] * len(is_entry)
        self._link(is_entry)
        # Pieces that a word ending at a node still has: follow the links to the root.
        self.left = [0] * len(is_entry)
        for node in self._by_depth():
            self.left[node] = self.popped[node] + self.left[self.fail[node]] if node else 0

    def _by_depth(self) -> list[int]:
        children: dict[int, list[tuple[int, int]]] = {}
        for key, child in self.edges.items():
            children.setdefault(key >> 8, []).append((key & 255, child))
        order, queue = [], deque([0])
        while queue:
            node = queue.popleft()
            order.append(node)
            queue.extend(child for _, child in children.get(node, ()))
        return order

    def _link(self, is_entry: list[bool]) -> None:
        parents = {child: (key >> 8, key & 255) for key, child in self.edges.items()}
        for node in self._by_depth()[1:]:
            parent, byte = parents[node]
            if is_entry[node]:
                self.popped[node] = 1  # the whole node is one piece; the rest starts at the root
                continue
            # Not an entry: its longest entry is that of the parent, or of where the parent's rest leads.
            at, pieces = self.fail[parent], self.popped[parent]
            while (following := self.edges.get(at << 8 | byte)) is None:
                pieces += self.popped[at]
                at = self.fail[at]
            self.fail[node], self.popped[node] = following, pieces

    def count(self, word: bytes) -> int:
        edges, node, pieces = self.edges, 0, 0
        for byte in word:
            while (following := edges.get(node << 8 | byte)) is None:
                pieces += self.popped[node]
                node = self.fail[node]
            node = following
        return pieces + self.left[node]


def read_ranks(path: str) -> list[bytes]:
    """Entries of a vocabulary file with a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return [b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``n_words``, ``n_tokens`` and ``longest_word_tokens``.

    A NULL or empty text has 0 of each. Repeated rows are counted one by one and other columns are
    ignored. The automaton goes to every task; its size is that of the vocabulary.
    """
    counter = PieceCounter(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of, known = counter.count, {}
        for batch in batches:
            rows = []
            for data in batch.column(1).cast(pa.binary()):
                words = (data.as_py() or b"").split()
                total = longest = 0
                for word in words:
                    n = known.get(word)
                    if n is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        n = known[word] = pieces_of(b" " + word)
                    total += n
                    if n > longest:
                        longest = n
                rows.append((len(words), total, longest))
            counts = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts], names)

    names = ["id", "n_words", "n_tokens", "longest_word_tokens"]
    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        count, f"id {kind}, n_words long, n_tokens long, longest_word_tokens long"
    )
    return counted.withColumnRenamed("id", key)


def tokens_in_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None, vocabulary: str = "byte_bpe_50k.tiktoken"
) -> DataFrame:
    """Word and token counts of every document.

    ``tokenizers`` is the folder of vocabulary files, by default the one named by TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], vocabulary)
    return count_tokens(read_table(spark, folder, "documents"), read_ranks(path))
