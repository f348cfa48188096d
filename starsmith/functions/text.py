"""Expressions that compare, measure and standardise text.

"Space" always means U+0020. Tabs and other whitespace are treated as ordinary characters.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    replace,
    rtrim,
    substr,
    substring,
    trim,
    upper,
    when,
)

NOT_AVAILABLE = "n/a"


def match_key(text: Column | str) -> Column:
    """Normalise a business key so that comparisons ignore case and trailing spaces."""
    return upper(rtrim(text))


def text_length(text: Column | str) -> Column:
    """Count code points, excluding trailing spaces."""
    return length(rtrim(text))


def is_untrimmed(text: Column) -> Column:
    """Check whether the text has leading or trailing spaces."""
    return text.startswith(" ") | text.endswith(" ")


def decode(
    text: Column,
    aliases_by_label: Mapping[str, Iterable[str]],
    default: Column | str = NOT_AVAILABLE,
) -> Column:
    """Map text to its label in `aliases_by_label`, ignoring case and surrounding spaces.

    Null and unmapped values return `default`.
    """
    lookup_key = upper(trim(text))
    decoded = lit(default)
    for label, aliases in reversed(list(aliases_by_label.items())):
        decoded = when(lookup_key.isin([s.upper() for s in aliases]), label).otherwise(
            decoded
        )
    return decoded


def normalize_spellings(
    text: Column,
    aliases_by_label: Mapping[str, Iterable[str]],
    blank: str = NOT_AVAILABLE,
) -> Column:
    """Map aliases to labels like `decode`, but pass unmapped, non-blank text through unchanged."""
    return decode(
        text, aliases_by_label, default=when(rtrim(text) != "", text).otherwise(blank)
    )


def split_composite_key(key: Column, prefix_length: int) -> tuple[Column, Column]:
    """Split a key into a fixed-width prefix and a suffix, dropping the one-character separator."""
    return substring(key, 1, prefix_length), substr(key, lit(prefix_length + 2))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading occurrence of `prefix`, ignoring case."""
    has_prefix = upper(substring(text, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(text)


def replace_separator(text: Column, separator: str, replacement: str = "") -> Column:
    """Replace every occurrence of `separator`, removing it by default."""
    return replace(text, lit(separator), lit(replacement))


def coalesce_known(
    primary: Column, fallback: Column, unknown: str = NOT_AVAILABLE
) -> Column:
    """Return `primary` unless it is null or `unknown`, then `fallback`, then `unknown`."""
    return when(primary != unknown, primary).otherwise(coalesce(fallback, lit(unknown)))


def concat_flag_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of true conditions with commas, in order; empty if none is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
