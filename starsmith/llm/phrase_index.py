"""Positional inverted index and phrase search, using only native Spark expressions.

The index is a materialized postings table, partitioned by document like the corpus, so frequent
terms cause no skew and building it needs no shuffle. A search ranks each phrase's terms by
frequency, shifts the postings of the rarest term by its distance to the second rarest, and
intersects the two lists. The few remaining candidates are verified against the document text to
check the other terms.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sign,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from starsmith.frames import union_all
from starsmith.llm.documents import (
    ROW_KEY,
    attach,
    keyed_texts,
    let,
    lower_ascii,
    row_key,
)
from starsmith.storage.scratch import materialize

# Matches runs of ASCII letters, digits and any non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Bin size, in words, for the range join on positions. Limits the fan-out caused by slop.
STRETCH = 32


def extract_terms(text: Column) -> Column:
    """Tokenize text into terms, lowercasing ASCII letters only."""
    return transform(regexp_extract_all(text, lit(TERM_PATTERN), 0), lower_ascii)


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index of `docs`. Each row of `postings` has a term, row key and 0-based position."""

    docs: DataFrame
    postings: DataFrame

    def lengths(self) -> DataFrame:
        """Return the word count (`n_words`) for each row key with at least one word."""
        return self.postings.groupBy(*ROW_KEY).agg(
            (F.max("position") + 1).alias("n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = 32 << 20
    ) -> DataFrame:
        """Find all in-order matches of each phrase's terms, with up to `slop` intervening words.

        `phrases` must have a non-empty `terms` array and a `label` of any groupable type. Each
        match has the row key, `label`, `start` and exclusive `end` word positions, and an `exact`
        flag. Phrases are broadcast in blocks of about `block_bytes`, based on their measured size,
        and each block rescans the index.
        """
        phrases = materialize(phrases.select("terms", "label"))
        phrase_bytes = octet_length(to_json(struct("terms", "label"))) + 16 * size(
            "terms"
        )
        num_blocks = max(
            1,
            math.ceil((phrases.agg(F.sum(phrase_bytes)).first()[0] or 0) / block_bytes),
        )
        block_id = pmod(xxhash64("terms"), lit(num_blocks))
        candidates = (
            self._candidates(phrases.where(block_id == i), slop)
            for i in range(num_blocks)
        )
        return self._confirmed(union_all(map(materialize, candidates)), slop)

    def _candidates(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Find candidate `starts` per row key and phrase by matching its two rarest terms."""
        phrase_probes = materialize(self._with_probes(phrases))
        probes = broadcast(phrase_probes.select("term", "second", "gap").distinct())
        second_terms = broadcast(
            phrase_probes.select(col("second").alias("term")).distinct()
        )

        expected_pos = col("position") + col("gap")
        signed_slop = sign("gap").cast("int") * slop
        min_pos = least(expected_pos, expected_pos + signed_slop)
        max_pos = greatest(expected_pos, expected_pos + signed_slop)
        bins = sequence(floor(min_pos / STRETCH), floor(max_pos / STRETCH))
        rarest_postings = self.postings.join(probes, "term").withColumn(
            "stretch", explode(bins)
        )
        second_postings = self.postings.join(second_terms, "term", "left_semi").select(
            col("doc_id").alias("partner_id"),
            col("text_hash").alias("partner_hash"),
            col("term").alias("partner_term"),
            col("position").alias("partner_position"),
        )
        join_conditions = [
            col("doc_id").eqNullSafe(col("partner_id")),
            col("text_hash") == col("partner_hash"),
            col("second") == col("partner_term"),
            col("stretch") == floor(col("partner_position") / STRETCH),
            col("partner_position").between(min_pos, max_pos),
        ]
        latest_start = col("position") - col("offset")
        return (
            rarest_postings.join(second_postings, join_conditions, "left_semi")
            .join(broadcast(phrase_probes), ["term", "second", "gap"])
            .withColumn("start", explode(sequence(latest_start - slop, latest_start)))
            .where(col("start") >= 0)
            .groupBy(*ROW_KEY, "terms", "label")
            .agg(collect_set("start").alias("starts"))
        )

    def _with_probes(self, phrases: DataFrame) -> DataFrame:
        """Add the rarest `term`, its `offset`, the `second` rarest and the `gap` between them.

        Phrases with a term missing from the corpus are dropped. For single-term phrases, `second`
        equals `term`.
        """
        phrase_terms = phrases.select(
            "terms", "label", posexplode("terms").alias("offset", "term")
        )
        query_terms = broadcast(phrase_terms.select("term").distinct())
        term_counts = (
            self.postings.join(query_terms, "term", "left_semi").groupBy("term").count()
        )
        by_frequency = sort_array(collect_set(struct("count", "offset", "term")))
        ranked = (
            phrase_terms.join(broadcast(term_counts), "term")
            .groupBy("terms", "label")
            .agg(by_frequency.alias("ranked"))
        )
        first = col("ranked")[0]
        second = coalesce(get("ranked", 1), first)
        return ranked.where(size("ranked") == size("terms")).select(
            "terms",
            "label",
            first["term"].alias("term"),
            first["offset"].alias("offset"),
            second["term"].alias("second"),
            (second["offset"] - first["offset"]).alias("gap"),
        )

    def _confirmed(self, candidates: DataFrame, slop: int) -> DataFrame:
        """Verify candidates against the document text, tokenizing each document once."""

        def find_matches(words: Column, phrase: Column) -> Column:
            spans = transform(
                phrase["starts"],
                lambda start: _match_phrase(words, phrase["terms"], start, slop),
            )
            return struct(
                phrase["label"].alias("label"), array_compact(spans).alias("places")
            )

        phrase_list = collect_list(struct("terms", "label", "starts")).alias("phrases")
        candidate_docs = attach(
            self.docs.select("doc_id", "text"),
            candidates.groupBy(*ROW_KEY).agg(phrase_list),
            "found",
        )
        matches = let(
            extract_terms(col("text")),
            lambda words: transform(
                "found.phrases", lambda phrase: find_matches(words, phrase)
            ),
        )
        return (
            candidate_docs.where(col("found").isNotNull())
            .select(*row_key(), matches.alias("read"))
            .select(*ROW_KEY, inline_outer("read"))
            .select(*ROW_KEY, "label", inline("places"))
        )


def build_index(docs: DataFrame) -> PositionalIndex:
    """Index every term in `docs`. Null text has no terms; duplicate rows give duplicate matches."""
    raw_terms = regexp_extract_all("text", lit(TERM_PATTERN), 0)
    postings = keyed_texts(docs).select(
        *ROW_KEY, posexplode(raw_terms).alias("position", "term")
    )
    return PositionalIndex(
        docs, materialize(postings.withColumn("term", lower_ascii(col("term"))))
    )


def _match_phrase(words: Column, phrase: Column, start: Column, slop: int) -> Column:
    """Return the shortest phrase match beginning at `start`, or null if there is none."""
    length = size(phrase)

    def make_state(num_matched: Column, num_read: Column) -> Column:
        return struct(num_matched.alias("found"), num_read.alias("read"))

    def advance(state: Column, word: Column) -> Column:
        is_next = word.eqNullSafe(get(phrase, state["found"])).cast("int")
        next_state = make_state(state["found"] + is_next, state["read"] + 1)
        return when(state["found"] < length, next_state).otherwise(state)

    def finish(state: Column) -> Column:
        end = start + state["read"]
        is_exact = state["read"] == length
        return when(
            state["found"] == length,
            struct(start.alias("start"), end.alias("end"), is_exact.alias("exact")),
        )

    span = aggregate(
        F.slice(words, start + 1, length + slop),
        make_state(lit(0), lit(0)),
        advance,
        finish,
    )
    return when(get(words, start) == phrase[0], span)
