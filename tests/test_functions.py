from datetime import date

import pytest
from pyspark.sql.functions import array, col, struct

from starsmith.functions import dates, numbers, text
from starsmith.plans import silver
from tests.support import create_df, session_settings


def check(spark, data_type, column_fn, cases):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == cases


def test_match_key_ignores_case_and_trailing_spaces(spark):
    check(
        spark,
        "string",
        text.match_key,
        {"ab  ": "AB", " ab": " AB", "ab\t": "AB\t", None: None},
    )


def test_text_length_counts_code_points_excluding_trailing_spaces(spark):
    check(
        spark, "string", text.text_length, {" 𠮷a  ": 3, "a\t": 2, "  ": 0, None: None}
    )


def test_is_untrimmed_detects_only_leading_or_trailing_spaces(spark):
    cases = {
        " a": True,
        "a ": True,
        " ": True,
        "a b": False,
        "\ta": False,
        "": False,
        None: None,
    }
    check(spark, "string", text.is_untrimmed, cases)


@pytest.mark.parametrize(
    ("vocabulary", "cases"),
    [
        (
            silver.MARITAL_STATUSES,
            {" s": "Single", "M": "Married", "Single": "n/a", None: "n/a"},
        ),
        (silver.CRM_GENDERS, {"f ": "Female", "M": "Male", "Female": "n/a", "": "n/a"}),
        (
            silver.ERP_GENDERS,
            {" female ": "Female", "MALE": "Male", "m": "Male", "\tF": "n/a"},
        ),
        (
            silver.PRODUCT_LINES,
            {"M ": "Mountain", "R": "Road", "t": "Touring", "S": "Other Sales"},
        ),
    ],
)
def test_decode_maps_codes_to_labels(spark, vocabulary, cases):
    check(spark, "string", lambda value: text.decode(value, vocabulary), cases)


def test_normalize_spellings_preserves_unknown_countries(spark):
    cases = {"usa ": "United States", " de": "Germany", " Chile": " Chile"}
    cases |= {"  ": "n/a", None: "n/a"}
    check(
        spark,
        "string",
        lambda value: text.normalize_spellings(value, silver.COUNTRIES),
        cases,
    )


def test_composite_key_is_split_at_prefix_length(spark):
    cases = {"AB-CD-EF-1": ["AB-CD", "EF-1"], "AB-C": ["AB-C", ""], None: [None, None]}
    check(
        spark, "string", lambda value: array(*text.split_composite_key(value, 5)), cases
    )


def test_prefix_is_stripped_only_once(spark):
    cases = {"NASK1": "K1", "nasK1": "K1", "NASNAS1": "NAS1"}
    cases |= {" NAS1": " NAS1", "NA": "NA", None: None}
    check(spark, "string", lambda value: text.strip_prefix(value, "NAS"), cases)


def test_separators_are_removed(spark):
    cases = {"K-00-1": "K001", "-k ": "k ", None: None}
    check(spark, "string", lambda value: text.replace_separator(value, "-"), cases)


def test_coalesce_known_prefers_primary_source(spark):
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        (None, None, "n/a"),
    ]
    df = create_df(spark, "crm string, erp string, chosen string", cases)
    coalesced = text.coalesce_known(col("crm"), col("erp"))
    assert df.withColumn("chosen", coalesced).collect() == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int_to_date_parses_only_valid_dates(spark, ansi):
    def parse_date(yyyymmdd):
        try:
            parsed = date(yyyymmdd // 10000, yyyymmdd // 100 % 100, yyyymmdd % 100)
        except ValueError:
            return None
        return parsed if parsed.year >= 1000 else None

    years = (999, 1000, 1582, 1900, 2000, 2011, 2024, 9999, 10000)
    values = [year * 10000 + mmdd for year in years for mmdd in range(1400)]
    values += [0, -1, -20200101, 2**31 - 1, -(2**31)]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(
            spark,
            "int",
            dates.int_to_date,
            {None: None, **{v: parse_date(v) for v in values}},
        )


def test_only_future_dates_become_null(spark):
    today = date(2025, 1, 1)
    past_date = date(1800, 1, 1)
    cases = {today: today, past_date: past_date, date(2025, 1, 2): None}
    check(spark, "date", lambda value: dates.null_if_after(value, today), cases)


def test_completed_years_increments_on_anniversary(spark):
    cases = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2025, 2, 28): 0,
        None: None,
    }
    check(
        spark,
        "date",
        lambda value: dates.completed_years(value, date(2025, 2, 28)),
        cases,
    )


def test_amount_and_price_are_each_repaired_from_raw_values(spark):
    cases = {
        (20, 2, 10): (20, 10, True),
        (None, 2, 10): (20, 10, True),
        (-20, 2, 10): (20, 10, True),
        (25, 2, 10): (20, 10, True),
        (20, 2, -10): (20, 10, True),
        (20, 2, None): (20, 10, True),
        (1, 99999, 99999): (9999800001, 99999, True),
        (25, 2, None): (25, 12, False),
        (50, 2, -10): (20, 25, False),
        (None, 2, -10): (20, None, False),
        (20, 2, 0): (0, 0, False),
        (20, 0, None): (20, None, False),
        (-7, 2, None): (None, -3, False),
        (20, None, 10): (20, 10, False),
        (20, -2, 10): (-20, 10, False),
        (-(2**31), -1, -(2**31)): (-(2**31), 2**31, False),
    }
    raw_cols = col("amount"), col("quantity"), col("price")
    amount = numbers.repair_amount(*raw_cols)
    price = numbers.repair_price(*raw_cols)
    repaired = struct(
        amount, price, numbers.is_valid_amount(amount, raw_cols[1], price)
    )
    df = create_df(spark, "amount int, quantity int, price int", cases)
    assert dict(df.select(struct(*raw_cols), repaired).collect()) == cases
