"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "text_hash",
    "row_key",
    "found",
    "fields",
    "planned",
    "document",
    "_key",
    "start",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words, vocab_size=5000):
    """Sample `num_words` words uniformly, so accidental overlap between texts is unlikely."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_texts_df(spark, rows):
    """Create a (doc_id, text) DataFrame with three partitions."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_colliding_columns(docs, *extra_columns):
    """Add COLLIDING_COLUMNS and `extra_columns`, each with its own name as a literal value."""
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in (*COLLIDING_COLUMNS, *extra_columns)]
    )


def assert_colliding_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def read_sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def make_edge_case_rows():
    """Return null, empty, blank, periodic, long and duplicate texts, with null and duplicate IDs."""
    passage = generate_text("passage", 120)
    duplicate_text = generate_text("twin", 100)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, f"{generate_text(5, 40)} {passage} {generate_text(6, 30)}"),
        (6, f"  {generate_text(7, 10)}\n\n{passage.replace(' ', chr(9), 20)} "),
        (-7, f"{passage[:-200]} É ß 😀\x00 {generate_text(8, 20)}"),
        (8, duplicate_text),
        (8, duplicate_text),
        (8, generate_text(9, 90)),
        (9, generate_text(9, 90) + " tail"),
        (None, passage),
        (None, generate_text(10, 100)),
        (None, None),
        (10, "ab " * 400),
        (11, "ab " * 150),
        (12, "x" * 3000),
        (13, generate_text(11, 30_000) + " " + passage),
        (2**62, duplicate_text),
    ]
