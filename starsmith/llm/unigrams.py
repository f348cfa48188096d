"""A smoothed word unigram model, used as a baseline for other models' scores."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log10

from starsmith.llm.arrays import RaggedArray, find_words, span_hashes, to_utf8_bytes
from starsmith.llm.scoring import count_events
from starsmith.storage.scratch import materialize

END_OF_TEXT = 0


def tokens(texts: pa.Array) -> RaggedArray:
    """Return 64-bit hashes of each text's ASCII-lowercased words, followed by `END_OF_TEXT`."""
    text_bytes = to_utf8_bytes(pc.ascii_lower(texts))
    words = find_words(text_bytes)
    hashes = span_hashes(text_bytes.values, words.starts, words.ends).view(np.int64)
    offsets = words.offsets + np.arange(len(words.offsets))
    return RaggedArray(np.insert(hashes, words.offsets[1:], END_OF_TEXT), offsets)


@dataclass(frozen=True)
class UnigramModel:
    """Materialised token `counts`, with the `total` token count and vocabulary size (`distinct`).

    Uses additive smoothing of 0.5. All unseen tokens share one out-of-vocabulary entry.
    """

    counts: DataFrame
    total: int
    distinct: int
    events = staticmethod(tokens)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up each row's token `key` and add its `log10` probability and a `known` flag."""
        count = coalesce("count", lit(0))
        probability = (count + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        requests_with_counts = requests.join(self.counts, "key", "left")
        return requests_with_counts.withColumns(
            {"log10": log10(probability), "known": count > 0}
        )


def train_unigrams(docs: DataFrame) -> UnigramModel:
    """Train a unigram model on all rows. Null text counts as empty; no rows gives zero counts."""
    counts = materialize(count_events(docs, tokens))
    total_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, total_tokens or 0, vocab_size)
