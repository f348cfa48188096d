"""Count greedy longest-match WordPiece tokens in linear time, without materialising them.

The vocabulary is a trie with failure links, following Song et al., "Fast WordPiece Tokenization"
(2021). On a mismatch, the current state's link gives the state to resume from and the number of
completed pieces, so no byte is read twice. The automaton's size is proportional to the vocabulary
and it is shipped in the task closure; the corpus is read once and not shuffled.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starsmith.llm.arrays import RaggedArray, text_slices
from starsmith.llm.documents import text_or_empty, with_struct_fields
from starsmith.llm.vocabulary import WORD_START

OUTPUT_FIELDS = ("n_words", "n_tokens", "n_unknown")
ROOT, DEAD_END = 0, -1
SLICE_BYTES = 1 << 22
MAX_CACHED_WORDS = 1 << 18
MAX_CACHED_WORD_BYTES = 64


class PieceAutomaton:
    """A trie of word pieces in which each state has a failure link and a count of popped pieces."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_states = set()
        for piece in sorted(pieces):
            state = ROOT
            for byte in piece:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                state = children[state][byte]
            terminal_states.add(state)

        self._edges: dict[int, int] = {}
        self._failure = [DEAD_END] * len(children)
        self._popped = [0] * len(children)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, state in children[parent].items():
                self._edges[parent << 8 | byte] = state
                link = (
                    (ROOT, 1)
                    if state in terminal_states
                    else self._inherited_link(parent, byte)
                )
                self._failure[state], self._popped[state] = link
                queue.append(state)

    def _inherited_link(self, parent: int, byte: int) -> tuple[int, int]:
        """Follow the parent's failure links to the first state with a transition on `byte`."""
        state = self._failure[parent]
        popped = self._popped[parent]
        while state != DEAD_END and (state << 8 | byte) not in self._edges:
            state, popped = self._failure[state], popped + self._popped[state]
        return self._edges.get(state << 8 | byte, DEAD_END), popped

    def count(self, word: bytes) -> int:
        """Return the number of pieces in `word`, or 0 if greedy tokenization fails."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        state, n_pieces = ROOT, 0
        for byte in WORD_START + word:
            while (next_state := edges.get(state << 8 | byte)) is None:
                state, n_pieces = failure[state], n_pieces + popped[state]
                if state == DEAD_END:
                    return 0
            state = next_state
        while state > ROOT:
            state, n_pieces = failure[state], n_pieces + popped[state]
        return n_pieces if state == ROOT else 0


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` using a vocabulary from `vocabulary.read_pieces`.

    Words are split on ASCII whitespace and may be of any length. A word that cannot be tokenized
    is unknown and counts as one token. All three counts are 0 for null or empty text. Each row is
    counted independently, regardless of its id.
    """
    automaton = PieceAutomaton(pieces)

    @arrow_udf(", ".join(f"{field} long" for field in OUTPUT_FIELDS))
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_count = lru_cache(MAX_CACHED_WORDS)(automaton.count)

        def count_pieces(word: bytes) -> int:
            return (
                cached_count(word)
                if len(word) <= MAX_CACHED_WORD_BYTES
                else automaton.count(word)
            )

        for texts in batches:
            chunks = [
                _count_tokens_per_text(texts[rows], count_pieces)
                for rows in text_slices(texts, SLICE_BYTES)
            ]
            yield pa.concat_arrays(chunks)

    return with_struct_fields(docs, count_batch_tokens(text_or_empty()), OUTPUT_FIELDS)


def _count_tokens_per_text(
    texts: pa.Array, count_pieces: Callable[[bytes], int]
) -> pa.StructArray:
    """Run the automaton once per distinct word, then sum the counts for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary())
    is_word = pc.binary_length(distinct_words).to_numpy() > 0
    n_pieces = np.fromiter(
        map(count_pieces, distinct_words.to_numpy(zero_copy_only=False)), np.int64
    )
    per_word_counts = (
        np.ones_like(n_pieces),
        np.maximum(n_pieces, 1),
        (n_pieces == 0).astype(np.int64),
    )
    word_ids = words.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    sums = [
        RaggedArray((counts * is_word)[word_ids], offsets).sums()
        for counts in per_word_counts
    ]
    return pa.StructArray.from_arrays(sums, OUTPUT_FIELDS)
