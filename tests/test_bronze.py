"""All review files in these tests are synthetic, and the malformed records are intentional."""

import csv
import random
import re
from datetime import datetime

import pytest

from marketmart.bronze import ingest, queries
from marketmart.bronze.inference import infer_types, with_inferred_types
from marketmart.bronze.review_files import (
    REVIEW_COLUMNS,
    select_invalid_records,
    parse_review_files,
    repair_records,
)
from marketmart.sources.csv_files import CsvExports
from marketmart.sources.schemas import SOURCES
from marketmart.sources.tables import RawTables, TableFolder
from tests.marketplace import REVIEW_HEADER
from tests.support import assert_same_table, make_df, read_review_file, collect_sorted

IDS = f"{'a' * 32},{'b' * 32}"
TIMES = "2017-03-10 00:00:00,2017-03-11 08:00:00"


def parse_review_texts(spark, *texts):
    files = [(f"{index:05}", text) for index, text in enumerate(texts)]
    return parse_review_files(
        make_df(spark, "file_name string, csv_text string", files)
    )


def collect_in_file_order(df, *columns):
    return [
        tuple(row)
        for row in df.orderBy("file_name", "record_number").select(*columns).collect()
    ]


def test_ingestion_is_idempotent_and_matches_source_tables(
    spark, awkward_dir, tmp_path
):
    raw = RawTables(spark, awkward_dir)
    exports = ingest.export_csv(spark, raw, str(tmp_path / "csv"))
    bronze = TableFolder(spark, str(tmp_path / "bronze"))
    bronze.overwrite("reviews", spark.range(5))
    assert ingest.ingest_exports(exports, bronze) == ingest.ingest_exports(
        exports, bronze
    )
    for name in SOURCES:
        assert_same_table(bronze.read(name), raw.read(name).replace("", None))


def test_single_nonconforming_value_widens_inferred_type(spark):
    columns = {
        "whole": ["+1", "-02", ""],
        "real": ["1", "2.", "-.5E3"],
        "time": ["2017-03-01", "2017-03-01 10:00:00", None],
        "odd_number": ["1", "2", "NaN"],
        "odd_time": ["2017-03-01", "2017-02-30", None],
        "mixed": ["2017-03-01", "2017", None],
        "blank": [None, "", None],
    }
    df = make_df(
        spark,
        ", ".join(f"{name} string" for name in columns),
        list(zip(*columns.values(), strict=True)),
    )
    actual = dict(
        collect_sorted(infer_types({"table": df}), "column_name", "inferred_type")
    )
    assert actual == dict.fromkeys(columns, "string") | {
        "whole": "integer",
        "real": "double",
        "time": "timestamp",
    }
    assert collect_sorted(with_inferred_types(df), "whole", "real") == [
        (None, -500.0),
        (-2, 2.0),
        (1, 1.0),
    ]


def test_untyped_ingestion_uses_narrowest_lossless_type(spark, tmp_path):
    columns = {
        "int": ["-2147483648", "+007"],
        "bigint": ["2147483648", ""],
        "decimal(38,0)": ["9" * 38, "9" * 38],
        "string": ["9" * 39, "1"],
        "double": ["1", "2e3"],
        "timestamp_ntz": ["2017-10-15", "2017-10-15 00:30:00"],
    }
    with open(tmp_path / "anything.csv", "w", newline="") as file:
        csv.writer(file).writerows([columns, *zip(*columns.values(), strict=True)])
    bronze = TableFolder(spark, str(tmp_path / "bronze"))
    assert (
        ingest.ingest_untyped(CsvExports(spark, str(tmp_path)), ["anything"], bronze)[
            "anything"
        ].row_count
        == 2
    )
    profile = ingest.profile_columns({"anything": bronze.read("anything")})
    assert collect_sorted(
        profile.where("column_name = stored_type").drop(
            "table_name", "column_name", "row_count"
        )
    ) == [
        ("bigint", 1, None, 2**31, None),
        ("decimal(38,0)", 0, None, 2e38, None),
        ("double", 0, None, 2001, None),
        ("int", 0, None, 7 - 2**31, None),
        ("string", 0, 40, None, None),
        ("timestamp_ntz", 0, None, None, datetime(2017, 10, 15, 0, 30)),
    ]


def test_empty_table_columns_are_inferred_as_string(spark):
    result = infer_types({"reviews": make_df(spark, "review_creation_date string", [])})
    assert collect_sorted(result) == [
        ("reviews", "review_creation_date", "string", 0, 0)
    ]


def test_parser_matches_python_csv_reader_on_sample_files(spark, sample_dir, sample_db):
    files = sample_db.sql("SELECT file_name, csv_text FROM raw_review_files").fetchall()
    expected = [
        (name, *record) for name, text in files for record in read_review_file(text)
    ]
    assert sorted(
        collect_sorted(queries.bronze_review_files(spark, sample_dir)), key=repr
    ) == sorted(expected, key=repr)


def random_review_file(rng: random.Random) -> str:
    scores = [
        "",
        "5",
        "-1",
        "+3",
        "007",
        "4.5",
        "five",
        " 5",
        "2147483647",
        "2147483648",
    ]
    line_end = rng.choice(["\n", "\r\n"])
    quote_all = rng.choice([True, False])

    def random_field(position: int) -> str:
        value = (
            rng.choice(scores)
            if position == 2
            else "".join(rng.choices('",\n\r\\ a📦', k=rng.randrange(6)))
        )
        return (
            '"' + value.replace('"', '""') + '"'
            if quote_all or re.search('[",\r\n]', value)
            else value
        )

    field_counts = rng.choices([*range(10), *[7] * 10], k=rng.randrange(12))
    lines = [",".join(map(random_field, range(count))) for count in field_counts]
    return line_end.join([REVIEW_HEADER, *lines]) + rng.choice(["", line_end])


def test_parser_matches_python_csv_reader_on_random_files(spark):
    texts = [random_review_file(random.Random(seed)) for seed in range(2000)]
    expected = [record for text in texts for record in read_review_file(text)]
    assert (
        collect_in_file_order(
            parse_review_texts(spark, *texts), "is_valid", *REVIEW_COLUMNS
        )
        == expected
    )


def test_long_comment_is_not_truncated(spark):
    message = 'a,"\r\n' * 200_000
    text = (
        f'{REVIEW_HEADER}\n{IDS},5,,"{message.replace(chr(34), chr(34) * 2)}",{TIMES}'
    )
    assert collect_in_file_order(
        parse_review_texts(spark, text), "review_comment_message"
    ) == [(message,)]


def test_unclosed_quote_does_not_consume_next_record(spark):
    text = f'{REVIEW_HEADER}\n{IDS},1,,"cut\n{IDS},2,,"whole",{TIMES}\n'
    assert collect_in_file_order(
        parse_review_texts(spark, text), "is_valid", "review_score"
    ) == [(False, None), (True, 2)]


@pytest.mark.parametrize(
    ("message", "defect"),
    [
        ("one, two", "unquoted_comma"),
        (',say "a",,', "unquoted_comma"),
        ("one\ntwo", "unquoted_line_break"),
        ("one,\r\n\r\ntwo\nthree, four\n", "unquoted_line_break"),
    ],
)
def test_repair_restores_exact_message(spark, message, defect):
    valid = f"{IDS},1,,fine,{TIMES}\n"
    malformed = f'{IDS},4,"a, title",{message},{TIMES}\n'
    result = repair_records(
        select_invalid_records(
            parse_review_texts(
                spark, f"{REVIEW_HEADER}\n{valid}{malformed}{malformed}{valid}"
            )
        )
    )
    expected = (defect, "a" * 32, "b" * 32, 4, "a, title", message, *TIMES.split(","))
    assert collect_in_file_order(result, "defect", *REVIEW_COLUMNS) == [
        expected,
        expected,
    ]


def test_unrecoverable_records_are_not_repaired(spark):
    lines = [
        f"{IDS},5,,cut",
        f"{IDS},5",
        f"{IDS},five,,a,{TIMES}",
        f"{IDS},1,,fine,{TIMES}",
        f"stray,{TIMES}",
    ]
    result = repair_records(
        select_invalid_records(
            parse_review_texts(spark, "\n".join([REVIEW_HEADER, *lines]))
        )
    )
    assert collect_in_file_order(
        result, "record_number", "defect", "is_repaired", "review_id"
    ) == [
        (1, "incomplete", False, None),
        (2, "incomplete", False, None),
        (3, "unreadable_score", False, None),
        (5, "incomplete", False, None),
    ]


def test_repaired_reviews_move_from_quarantine_to_bronze(spark, tmp_path):
    text = f"{REVIEW_HEADER}\n{IDS},1,,fine,{TIMES}\n{IDS},2,,one\ntwo,{TIMES}\n{IDS},3"
    files_df = make_df(spark, "file_name string, csv_text string", [("f", text)])
    bronze = TableFolder(spark, str(tmp_path))
    ingest.ingest_review_files(files_df, bronze)
    assert collect_sorted(bronze.read(ingest.QUARANTINED_REVIEWS), "record_number") == [
        (2,),
        (3,),
        (4,),
    ]
    ingest.ingest_review_files(files_df, bronze, repair=True)
    assert collect_sorted(
        bronze.read(ingest.LANDED_REVIEWS), "review_comment_message"
    ) == [("fine",), ("one\ntwo",)]
    assert collect_sorted(bronze.read(ingest.QUARANTINED_REVIEWS)) == [
        ("f", 4, f"{IDS},3")
    ]


def test_repair_accounts_for_every_quarantined_sample_record(spark, sample_dir):
    result = queries.bronze_review_repair(spark, sample_dir).toPandas()
    assert (
        result.fragments.sum()
        == queries.bronze_review_files(spark, sample_dir).where("NOT is_valid").count()
    )
    repaired = result[result.is_repaired]
    assert len(repaired) > 0
    assert repaired.review_comment_message.str.contains("[,\n]").all()
