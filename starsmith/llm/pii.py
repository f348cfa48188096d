"""Detect and redact PII using only native Spark expressions, in one pass and without a shuffle.

For each PII type, a regex finds the leftmost non-overlapping candidate spans. A validator, using a
checksum where the type has one, accepts or rejects each. Context words near a valid span then raise
or lower its score, and spans that meet the minimum score are reported.

Rows are processed independently, so duplicate rows and null ids need no special handling. Null or
empty text has no spans and is left unchanged. Runtime is nearly linear in the text length,
regardless of the number of spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from starsmith.llm.documents import let, text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CUE_BONUS = 0.35
NEGATIVE_CUE_PENALTY = 0.2
# Context words suggesting that a number identifies an item rather than a person.
NEGATIVE_CUES = "invoice|isbn|order|part|release|serial|sku|version"
SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,score:double,byte_start:int,byte_end:int>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    `needs` is a cheap prefilter pattern that every match contains. `score` is the base score of a
    valid span, and `cues` are the context words that boost it. If `supplement` is set, a span is
    reported only when no earlier span already covers it.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    cues: str
    needs: str = "[0-9]"
    supplement: bool = False


def passes_luhn(digits: Column) -> Column:
    """Return whether the digits pass the Luhn (mod 10) checksum."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        regexp_extract_all(reverse(digits), lit("[0-9]"), 0),
        lambda digit, i: when(i % 2 == 1, doubled[digit.cast("int")]).otherwise(
            digit.cast("int")
        ),
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Return whether an account number passes the IBAN mod-97 checksum."""
    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    values = transform(
        regexp_extract_all(rotated, lit("[0-9A-Z]"), 0),
        lambda char: conv(char, 36, 10).cast("int"),
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(12, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    account = replace(match, lit(" "), lit(""))
    return F.length(account).between(15, 34) & passes_mod97(account)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


CARD_CUES = "amex|card|carte|credit|debit|karte|kreditkarte|mastercard|tarjeta|visa"
PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"

# The possessive quantifiers and lookbehinds do not change what matches. They prevent long runs of
# letters or digits from being rescanned at every character or overflowing the regex engine's stack.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=isnotnull,
        score=0.9,
        cues="contact|correo|courriel|e-mail|email|mail|mailto",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        confirm=_is_ip,
        score=0.75,
        cues="address|client|host|ip|ipv4|login|server",
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?+[0-9])++", confirm=_is_card, score=0.8, cues=CARD_CUES
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=_is_phone,
        score=0.75,
        cues=PHONE_CUES,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        confirm=_is_iban,
        score=0.9,
        cues="account|bank|compte|cuenta|iban|konto",
        supplement=True,
    ),
    # A card number next to other digits, which the card pattern above would merge into one match.
    Recognizer(
        "card",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        confirm=_is_card,
        score=0.6,
        cues=CARD_CUES,
        supplement=True,
    ),
    # A phone number without its country code.
    Recognizer(
        "phone",
        r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        confirm=_is_phone,
        score=0.3,
        cues=PHONE_CUES,
        supplement=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        confirm=_is_ssn,
        score=0.3,
        cues="social security|ssn|taxpayer",
        supplement=True,
    ),
)


def find_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a `pii` column of detected spans, sorted by `start` and then by recognizer `rank`.

    Each span has a `kind`, a `score`, and `start` and exclusive `end` as 0-based code point
    offsets; `byte_start` and `byte_end` are the equivalent UTF-8 byte offsets. With the default
    `min_score`, context never filters out a valid span from a non-supplemental recognizer.
    """
    return docs.withColumn(
        "pii", _find_all_spans(text_or_empty(), min_score, recognizers)
    )


def redact_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`, merging overlapping spans."""
    text = col("text")
    redacted = let(
        _find_all_spans(text_or_empty(), min_score, recognizers),
        lambda spans: when(size(spans) > 0, _remove_spans(text, spans)).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def _find_all_spans(
    text: Column, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    spans_by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_prefilter.setdefault(recognizer.needs, []).append(
            _find_spans(text, recognizer, rank)
        )
    span_arrays = [
        when(text.rlike(prefilter), concat(*spans)).otherwise(
            array().cast(SPANS_SCHEMA)
        )
        for prefilter, spans in spans_by_prefilter.items()
    ]
    sorted_spans = sort_array(
        F.filter(concat(*span_arrays), lambda span: span["score"] >= min_score)
    )
    is_supplement = lit([recognizer.supplement for recognizer in recognizers])

    def drop_covered_supplements(spans: Column) -> Column:
        return let(
            _max_end_before(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: ~is_supplement[span["rank"]]
                | (span["byte_end"] > max_ends[i]),
            ),
        )

    return let(sorted_spans, drop_covered_supplements)


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return an array with a span for each valid match and null for each invalid one.

    Spark returns the matched text but not its offsets. Splitting on the same pattern gives the gaps
    between matches, which are used to compute the offsets and extract the surrounding context.
    """

    def compute_end_offsets(
        matches: Column, gaps: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        lengths = transform(
            matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
        )
        return _prefix_scan(lengths, lambda acc, length: acc + length)

    def build_span(
        match: Column, i: Column, gaps: Column, end_offsets: Column
    ) -> Column:
        end = end_offsets[0][i]
        byte_end = end_offsets[1][i]
        context_chars = lit(CONTEXT_CHARS)
        context = concat_ws(
            " ", right(gaps[i], context_chars), left(gaps[i + 1], context_chars)
        )
        fields = struct(
            (end - F.length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            lit(recognizer.kind).alias("kind"),
            _score_match(recognizer, context).alias("score"),
            (byte_end - octet_length(match)).alias("byte_start"),
            byte_end.alias("byte_end"),
        )
        return when(recognizer.confirm(match), fields)

    def build_spans(matches: Column, gaps: Column) -> Column:
        return let(
            array(
                compute_end_offsets(matches, gaps, F.length),
                compute_end_offsets(matches, gaps, octet_length),
            ),
            lambda end_offsets: transform(
                matches, lambda match, i: build_span(match, i, gaps, end_offsets)
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(SPANS_SCHEMA))

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def has_cue(cues: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{cues})\b").cast("int")

    adjustment = (
        has_cue(recognizer.cues) * POSITIVE_CUE_BONUS
        - has_cue(NEGATIVE_CUES) * NEGATIVE_CUE_PENALTY
    )
    return F.round(least(adjustment + recognizer.score, lit(1.0)), 2)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices by byte because code point indexing needs a scan."""

    def rebuild_text(text_bytes: Column, max_ends: Column) -> Column:
        def render_gap_and_placeholder(span: Column, i: Column) -> Column:
            gap_length = span["byte_start"] - max_ends[i]
            gap = substr(text_bytes, max_ends[i] + 1, gap_length).cast("string")
            return when(
                gap_length >= 0, concat(gap, lit("["), upper(span["kind"]), lit("]"))
            )

        tail = substr(text_bytes, element_at(max_ends, -1) + 1).cast("string")
        return concat(
            array_join(transform(spans, render_gap_and_placeholder), ""), tail
        )

    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            _max_end_before(spans), lambda max_ends: rebuild_text(text_bytes, max_ends)
        ),
    )


def _max_end_before(spans: Column) -> Column:
    """Return the running maximum of `byte_end` before each span, then the overall maximum."""
    return _prefix_scan(array_prepend(spans["byte_end"], 0), greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log n passes; appending one by one would be O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial)).cast("int")), initial, scan_step
        )

    return let(values, scan)
