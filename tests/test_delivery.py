"""Tests for CSV parsing and validation. The malformed lines are synthetic."""

import gzip
from datetime import date

import pytest
from starsmith.sources import schemas
from starsmith.sources.delivery import (
    ONE_SPLIT_PER_TASK_CONF,
    get_accepted_rows,
    validate_lines,
    read_csv_files,
)
from tests.support import to_multiset, create_df


def validate_texts(spark, table, texts):
    lines = [
        ("file.csv", line_no, table, text)
        for line_no, text in enumerate(texts, start=2)
    ]
    return validate_lines(create_df(spark, schemas.DELIVERY_LINES, lines))


def test_validation_reports_first_matching_reject_reason(spark):
    oversized_field = "x" * 51
    expected_reasons = {
        "K1,2020-02-29,F": None,
        "K1,0001-01-31,F": None,
        ",,": None,
        f"{'𠮷' * 50},,": None,
        "K1,2020-02-29": "field_count",
        '"K,1",2020-02-29,F': "field_count",
        " ": "field_count",
        f"{oversized_field},never,F,": "field_count",
        "K1,2023-02-29,F": "bad_value",
        "K1,2023-2-1,F": "bad_value",
        "K1, 2023-02-01,F": "bad_value",
        "K1,2023-02-01T00:00,F": "bad_value",
        "CID,BDATE,GEN": "bad_value",
        f"{oversized_field},never,F": "bad_value",
        f"{oversized_field},,F": "too_long",
        f"K1,,{' ' * 51}": "too_long",
    }
    reasons_df = validate_texts(spark, schemas.DEMOGRAPHICS, expected_reasons).select(
        "line_text", "reason"
    )
    assert dict(reasons_df.collect()) == expected_reasons


def test_accepted_fields_are_cast_without_cleansing(spark):
    lines_df = validate_texts(
        spark, schemas.PRODUCTS, ['+07, a ,"b",-0,,2020-01-31,\r', ",,,,,,", "", "x"]
    )
    assert to_multiset(get_accepted_rows(lines_df, schemas.PRODUCTS)) == to_multiset(
        [(7, " a ", '"b"', 0, None, date(2020, 1, 31), None), (None,) * 7]
    )


def test_read_csv_files_preserves_raw_lines(spark, tmp_path):
    lines = [
        ' a,"b" \r',
        '"open,quote',
        "#no,comment",
        "back\\,sl\x00ash",
        "c,d\re",
        ",",
        " ",
        "\t",
        "",
    ]
    lines.append("é," * 9000)
    content = "\n".join(["CID,CNTRY\r", *lines]).encode()
    (tmp_path / "one.csv").write_bytes(content)
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(content + b"\n"))
    lines_df = read_csv_files(spark, {schemas.LOCATIONS: str(tmp_path)})
    assert lines_df.dtypes == create_df(spark, schemas.DELIVERY_LINES, []).dtypes
    assert to_multiset(
        lines_df.select("file_name", "line_no", "line_text")
    ) == to_multiset(
        (name, *line)
        for name in ("one.csv", "two.csv.gz")
        for line in enumerate(["CID,CNTRY\r", *lines], 1)
    )


def test_only_headers_are_skipped_when_files_span_multiple_splits(
    spark, tmp_path, monkeypatch
):
    for setting in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        monkeypatch.setitem(ONE_SPLIT_PER_TASK_CONF, setting, "1000")
    lines = [f"K{i},\r" if i % 2 else f"K{i}," for i in range(2000)]
    files = {"big.csv": lines, "small.csv": lines[:3], "tiny.csv": lines[:1]}
    for name, content in files.items():
        (tmp_path / name).write_bytes("\n".join(["CID,CNTRY", *content]).encode())
    validated_df = validate_lines(
        read_csv_files(spark, {schemas.LOCATIONS: str(tmp_path)})
    )
    assert to_multiset(
        validated_df.where("NOT skipped").select("line_text")
    ) == to_multiset(
        (line.removesuffix("\r"),) for content in files.values() for line in content
    )
