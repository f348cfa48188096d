"""Document-level language identification using a string kernel and kernel ridge regression.

The kernel counts the distinct byte n-grams of length up to `MAX_GRAM` that two texts share,
normalized so that self-similarity is 1 (Ionescu et al., 2014). A subset of the training texts serve
as Nystrom landmarks, and a one-vs-rest regression is fitted for each language on the kernel values
against them. Executors aggregate the normal equations, so the driver only solves a
landmarks-by-landmarks system. The solution is converted to one weight per n-gram and language, so
scoring a batch is a single product of its presence matrix and the weights, with no shuffle.

Texts that are null or have no letters are labelled `und` with score 0. They are excluded from
training, as are rows with a null `lang`. A model with no training data always predicts `und`.
Training examples are deduplicated, and ties go to the language that sorts first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starsmith.llm.arrays import (
    RaggedArray,
    run_start_mask,
    unaligned_view,
    mix64,
    split_batches,
    text_slices,
    to_utf8_bytes,
)
from starsmith.llm.documents import text_or_empty, with_struct_fields
from starsmith.storage.scratch import materialize, short_lived_scratch

UNDETERMINED = "und"
MAX_GRAM = 4
GRAM_BITS = 8 * MAX_GRAM


@dataclass(frozen=True)
class LanguageClassifier:
    """Trained model. `weights` has a row per sorted landmark n-gram and a column per language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def train_language_classifier(
    docs: DataFrame,
    max_examples: int = 8000,
    landmarks: int = 256,
    landmark_grams: int = 4096,
    ridge: float = 0.01,
) -> LanguageClassifier:
    """Train on the full `text` and the `lang` of at most `max_examples` rows, sampled by hash.

    The examples, and the landmarks chosen from them, are allocated equally across languages, so
    the number of languages must not exceed `landmarks`. Each landmark is only a basis vector and
    keeps its `landmark_grams` lowest-hashing n-grams, which bounds the model size.
    """
    labelled = docs.where(col("lang").isNotNull() & has_letter())
    distinct_count = approx_count_distinct("text")
    counts_by_lang = dict(
        labelled.groupBy("lang").agg(distinct_count).take(landmarks + 1)
    )
    if len(counts_by_lang) > min(landmarks, max_examples):
        raise ValueError(
            "there must be at least one landmark and one example for each language"
        )
    languages = sorted(counts_by_lang)
    if not languages:
        return LanguageClassifier(
            [], np.zeros(0, np.int64), np.zeros((0, 0), np.float32)
        )

    with short_lived_scratch(docs.sparkSession):
        examples = materialize(
            _sample_examples(labelled, counts_by_lang, max_examples // len(languages))
        )
        landmark_examples = examples.where(col("place") <= landmarks // len(languages))
        basis = _build_landmarks(landmark_examples, landmark_grams)
        moments = _normal_equations(examples, languages, basis)

    num_landmarks = len(basis.norms)
    system = moments[:, :num_landmarks] + ridge * sum(
        block.T @ block for block in basis.unit_vectors()
    )
    coefficients = np.linalg.lstsq(system, moments[:, num_landmarks:], rcond=1e-10)[0]
    weights = np.concatenate([block @ coefficients for block in basis.unit_vectors()])
    return LanguageClassifier(languages, basis.grams, weights.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add `lang_pred` and `score`, the predicted language's regression output clipped to [0, 1]."""
    return with_struct_fields(docs, _predict_language(model), ["lang_pred", "score"])


def filter_identified_languages(
    docs: DataFrame, model: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Drop documents that have no letters or whose best language score is below `min_score`.

    If the model has no languages, the score filter is skipped and all texts with letters are kept.
    """
    docs_with_letters = docs.where(has_letter())
    return (
        docs_with_letters.where(_predict_language(model)["score"] >= min_score)
        if model.languages
        else docs_with_letters
    )


def has_letter() -> Column:
    """Return whether the text contains any Unicode letter."""
    return text_or_empty().rlike(r"\p{L}")


def extract_ngrams(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield each text's distinct n-grams, encoded as integers, for n from `MAX_GRAM` down to 1.

    Only the longest n-grams need sorting. Shorter ones are their prefixes, so are already in order.
    """
    normalized = _normalize_texts(texts)
    ngrams = unaligned_view(normalized.values, ">u8")[:-1] >> np.uint64(64 - GRAM_BITS)
    keys = (normalized.owners() << GRAM_BITS | ngrams.view(np.int64))[
        normalized.values != 0
    ]
    keys.sort()
    text_bounds = np.arange(len(texts) + 1) << GRAM_BITS
    for unused_bits in range(0, GRAM_BITS, 8):
        keys = keys >> unused_bits << unused_bits
        keys = keys[run_start_mask(keys)]
        full_length_keys = keys[keys & (0xFF << unused_bits) != 0]
        yield RaggedArray(
            full_length_keys & ((1 << GRAM_BITS) - 1),
            np.searchsorted(full_length_keys, text_bounds),
        )


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase texts, surround words with single spaces, and zero-pad to terminate n-grams."""
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[: ord("a")] = byte_map[ord("z") + 1 : 0x80] = ord(" ")
    byte_map[0xFF] = 0
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    suffix = b" " + b"\xff" * (MAX_GRAM - 1)
    padded = to_utf8_bytes(pc.binary_join_element_wise(b" ", lowercased, suffix, b""))
    values = byte_map[padded.values]
    extra_spaces = np.flatnonzero((values[1:] == ord(" ")) & (values[:-1] == ord(" ")))
    return RaggedArray(
        np.delete(values, extra_spaces),
        padded.offsets - np.searchsorted(extra_spaces, padded.offsets),
    )


def _presence_matrix(
    texts: pa.Array, ngram_index: pd.Index
) -> tuple[list[RaggedArray], np.ndarray]:
    """Return the sparse presence matrix over `ngram_index`, one block per n, and the row norms."""
    blocks, ngram_counts = [], np.zeros(len(texts))
    for ngrams in extract_ngrams(texts):
        columns = ngram_index.get_indexer(ngrams.values)
        in_vocab = np.flatnonzero(columns >= 0)
        blocks.append(
            RaggedArray(columns[in_vocab], np.searchsorted(in_vocab, ngrams.offsets))
        )
        ngram_counts += ngrams.lengths
    return blocks, np.sqrt(ngram_counts)[:, None]


def _sample_examples(
    labelled: DataFrame, counts_by_lang: dict[str, int], quota: int
) -> DataFrame:
    """Deterministically sample up to `quota` distinct texts per language, ranked in `place`."""
    fractions = map_from_arrays(
        lit(list(counts_by_lang)), lit([2 * quota / n for n in counts_by_lang.values()])
    )
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    hashed = labelled.select("lang", "text", uniform_hash.alias("draw"))
    deduplicated = (
        hashed.where(col("draw") < fractions[col("lang")])
        .groupBy("lang", "text")
        .agg(F.min("draw").alias("draw"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return deduplicated.select("lang", "text", rank.alias("place")).where(
        col("place") <= quota
    )


class _Landmarks(NamedTuple):
    """Sorted landmark n-grams, a bit-packed n-gram-by-landmark presence matrix, and its norms."""

    grams: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    def presence(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=len(self.norms))

    def unit_vectors(self, block_size: int = 1 << 13) -> Iterator[np.ndarray]:
        """Yield the landmarks as normalized column vectors, `block_size` rows at a time."""
        for start in range(0, len(self.grams), block_size):
            yield self.presence(slice(start, start + block_size)) / self.norms


def _build_landmarks(landmark_examples: DataFrame, max_ngrams: int) -> _Landmarks:
    def sample_ngrams(text: pa.Array) -> np.ndarray:
        ngrams = np.concatenate([block.values for block in extract_ngrams(text)])
        return ngrams[np.argsort(mix64(ngrams.view(np.uint64)))[:max_ngrams]]

    @arrow_udf("array<long>")
    def sample_ngrams_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sample_ngrams(texts[row : row + 1]) for row in range(len(texts))]
        )

    collected = landmark_examples.select(
        "lang", "place", sample_ngrams_udf("text").alias("grams")
    ).toArrow()
    ngram_lists = collected.sort_by([("lang", "ascending"), ("place", "ascending")])[
        "grams"
    ]
    ngrams, rows = np.unique(
        pc.list_flatten(ngram_lists).to_numpy(), return_inverse=True
    )
    landmark_indices = pc.list_parent_indices(ngram_lists).to_numpy()
    bits = np.zeros((len(ngrams), (len(ngram_lists) + 7) // 8), np.uint8)
    np.bitwise_or.at(
        bits,
        (rows, landmark_indices // 8),
        (0x80 >> landmark_indices % 8).astype(np.uint8),
    )
    return _Landmarks(ngrams, bits, np.sqrt(np.bincount(landmark_indices)))


def _normal_equations(
    examples: DataFrame, languages: list[str], basis: _Landmarks
) -> np.ndarray:
    """Return [K^T K | K^T Y] for the example-by-landmark kernel matrix K and one-hot labels Y."""
    num_landmarks = len(basis.norms)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ngram_index = pd.Index(basis.grams)
        total = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in split_batches(batches):
            blocks, norms = _presence_matrix(batch["text"], ngram_index)
            overlap_counts = np.zeros((len(batch), num_landmarks))
            for block in blocks:
                for row, columns in enumerate(
                    np.split(block.values, block.offsets[1:-1])
                ):
                    overlap_counts[row] += basis.presence(columns).sum(
                        axis=0, dtype=np.uint32
                    )
            kernel = overlap_counts / norms / basis.norms
            labels = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages))
            ]
            total += kernel.T @ np.hstack((kernel, labels))
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, value double")
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy().reshape(num_landmarks, -1)


def _predict_language(model: LanguageClassifier) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return undetermined

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngram_index = pd.Index(model.grams)
        for texts in batches:
            score_chunks = [
                _compute_scores(texts[rows], ngram_index, model.weights)
                for rows in text_slices(texts)
            ]
            scores = np.concatenate(score_chunks)
            predictions = pa.array(model.languages).take(scores.argmax(axis=1))
            top_scores = scores.max(axis=1).clip(0, 1)
            yield pa.StructArray.from_arrays(
                [predictions, top_scores], ["lang_pred", "score"]
            )

    return when(has_letter(), predict(text_or_empty())).otherwise(undetermined)


def _compute_scores(
    texts: pa.Array, ngram_index: pd.Index, weights: np.ndarray
) -> np.ndarray:
    """Multiply the texts' normalized presence matrix by the weights and round to four decimals."""
    blocks, norms = _presence_matrix(texts, ngram_index)
    products = (
        RaggedArray(weights.take(block.values, axis=0), block.offsets).sums()
        for block in blocks
    )
    return (sum(products) / norms).round(4)
