import csv
import itertools
import os
import random
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from marketmart.sources import files
from marketmart.sources.csv_files import read_csv, write_csv
from marketmart.sources.incremental import AppendTable, MergeTable
from marketmart.sources.scratch import (
    materialize,
    release,
    create_scratch_folder,
    self_cleaning,
    short_lived_tables,
)
from marketmart.sources.tables import TableFolder, TableNotReady
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_executed_plan,
    make_df,
    collect_sorted,
    settings,
)

SCHEMA = "key int, value string"
JOB_FAILURE_EXCEPTIONS = (Py4JJavaError, PySparkException)


def create_failing_df(spark):
    return spark.range(4).selectExpr(
        "int(id) AS key", "string(raise_error('stop')) AS value"
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "#",
        "\t",
        "\0",
        "\ufeff",
        "\x85",
        "📦",
    ]
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    rows = [(value, value, value) for value in [*values, "null", "NaN", "x" * 100_000]]
    write_csv(
        make_df(spark, "first string, middle string, last string", rows),
        str(tmp_path / "export"),
    )
    assert collect_sorted(read_csv(spark, str(tmp_path / "export"))) == sorted(rows)


def test_csv_round_trip_preserves_numbers_and_converts_empty_strings_to_null(
    spark, tmp_path
):
    column_types = {"text": "string", "price": "decimal(18,2)", "lat": "double"}
    rows = [
        ("", Decimal("-9999999999999999.99"), 1e-7),
        (None, Decimal("0.00"), -23.123456789012345),
    ]
    write_csv(
        make_df(spark, "text string, price decimal(18,2), lat double", rows),
        str(tmp_path / "export"),
    )
    assert collect_sorted(read_csv(spark, str(tmp_path / "export"), column_types)) == [
        (None, *row[1:]) for row in rows
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_matches_columns_by_name_and_preserves_strings(
    spark, tmp_path, line_end, encoding
):
    lines = ['"extra.column",value,"key"', 'x,"a\r\n""b""\nc",01037', 'y,"",2', ""]
    (tmp_path / "in.csv").write_bytes(line_end.join(lines).encode(encoding))
    df = read_csv(spark, str(tmp_path / "in.csv"), {"key": "int", "value": "string"})
    assert collect_sorted(df) == [("x", 'a\r\n"b"\nc', 1037), ("y", None, 2)]


def test_read_csv_partitions_single_line_records_without_shuffle(spark, tmp_path):
    rows = [(key, f'"{key}", too') for key in range(2000)]
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file).writerows([("key", "value"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        df = read_csv(spark, str(tmp_path / "in.csv"), {"key": "int"})
        assert df.rdd.getNumPartitions() > 1
        assert collect_sorted(df) == rows
        assert "Exchange" not in get_executed_plan(df)


def test_read_csv_preserves_multiline_fields_across_splits_with_lf_and_crlf(
    spark, tmp_path
):
    rng = random.Random(1)
    fragments = ['"', ",", "\n", "\r\n", "\n\n", "text", '\n7,"', "\nkey,value\n"]
    rows = [
        (key, "".join(rng.choices(fragments, k=rng.randint(1, 9))))
        for key in range(300)
    ]
    rows[40] = (40, "a field that is longer than several splits\n" * 30)
    for name, line_end, file_rows in ("a", "\n", rows[:150]), ("b", "\r\n", rows[150:]):
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("key", "value"), *file_rows]
            )
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.files.maxPartitionBytes": "200"}
    ):
        df = read_csv(spark, str(tmp_path), {"key": "int"})
        assert df.rdd.getNumPartitions() > 2
        assert collect_sorted(df) == rows


@pytest.mark.parametrize("last", ["x,y", '"x\n",y'])
def test_read_csv_preserves_unescaped_quotes_and_rows_matching_header(
    spark, tmp_path, last
):
    (tmp_path / "in.csv").write_text(f'a,b\n5" screen,1\na,b\n\n{last}')
    assert collect_sorted(read_csv(spark, str(tmp_path / "in.csv")))[:2] == [
        ('5" screen', "1"),
        ("a", "b"),
    ]


def test_read_csv_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,value\n1,2\n")
    (tmp_path / "b.csv").write_text("value,key\n1,2\n")
    with pytest.raises(ValueError, match="header of the other files"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("record", ["five,a", "5", "5,a,b", '5,"never closed'])
def test_read_csv_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "in.csv").write_text(f"key,value\n{record}\n")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="MALFORMED_RECORD"):
        read_csv(
            spark, str(tmp_path / "in.csv"), {"key": "int", "value": "string"}
        ).collect()


def test_read_csv_raises_on_missing_column(spark, tmp_path):
    (tmp_path / "in.csv").write_text("key\n1\n")
    with pytest.raises(ValueError, match="lacks the columns value"):
        read_csv(spark, str(tmp_path / "in.csv"), {"key": "int", "value": "string"})


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_overwriting_replaces_rows_and_schema(spark, tmp_path, table_format):
    folder = TableFolder(spark, str(tmp_path), table_format)
    assert folder.overwrite("table", spark.range(100)).row_count == 100
    assert folder.overwrite("table", make_df(spark, SCHEMA, [(1, "a")])).row_count == 1
    assert folder.read("table").columns == ["key", "value"]
    assert collect_sorted(folder.read("table")) == [(1, "a")]


def test_empty_table_preserves_schema(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    assert (
        folder.overwrite(
            "table", make_df(spark, SCHEMA, []), partition_by=["value"]
        ).row_count
        == 0
    )
    assert folder.read("table").dtypes == [("key", "int"), ("value", "string")]


def test_uncommitted_table_cannot_be_read(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    spark.range(3).write.parquet(folder.path("table"))
    assert folder.records() == {}
    with pytest.raises(TableNotReady):
        folder.read("table")


def test_write_record_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "log" / "1.json")
    files.write_record(spark, path, {"city": "São Tomé"})
    with pytest.raises(FileExistsError):
        files.write_record(spark, path, {})
    assert files.read_json_record(spark, path) == {"city": "São Tomé"}
    assert files.list_names(spark, str(tmp_path / "log")) == ["1.json"]


def test_append_is_idempotent_per_part(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(table.read()) == []
    for part_id in (0, 1, 1):
        table.append(make_df(spark, SCHEMA, [(part_id, "a")]), part_id)
    assert collect_sorted(table.read()) == [(0, "a"), (1, "a")]
    assert table.row_count() == 2


@pytest.mark.parametrize(("bystanders", "is_rewritten"), [(0, True), (100, False)])
def test_merge_table_applies_upserts_and_deletes_across_compaction(
    spark, tmp_path, bystanders, is_rewritten
):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=3)
    initial_batch = {1: "ab", 2: "c", 3: "d", 10: "x" * bystanders}
    expected = {}
    for batch_id, changes in enumerate(
        [
            initial_batch,
            {1: "e", 4: "f"},
            {2: "", 4: "gh"},
            {2: "i", 1: ""},
            {3: "j", 9: ""},
        ]
    ):
        updates_df = make_df(
            spark,
            SCHEMA,
            [(key, value) for key, values in changes.items() for value in values],
        )
        table.upsert(
            updates_df,
            remove=make_df(spark, "key int", [(key,) for key in changes]),
            batch_id=batch_id,
        )
        expected |= changes
        assert collect_sorted(table.read()) == sorted(
            (key, value) for key, values in expected.items() for value in values
        )
        assert table.last_batch_id() == batch_id
    assert collect_sorted(table.read(keys=make_df(spark, "key int", [(3,), (4,)]))) == [
        (3, "j"),
        (4, "g"),
        (4, "h"),
    ]

    superseded_paths = table.superseded_paths()
    assert [int(Path(path).name) for path in superseded_paths] == (
        [0, 1, 2, 3] if is_rewritten else [1, 2, 3]
    )
    assert not any(
        path in input_file
        for path in superseded_paths
        for input_file in table.read().inputFiles()
    )


def test_long_running_merge_avoids_file_listing_and_deletes_own_superseded_versions(
    spark, tmp_path, monkeypatch
):
    MergeTable(spark, str(tmp_path), SCHEMA, ["key"]).overwrite(
        make_df(spark, SCHEMA, [(0, "from an earlier run")])
    )
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    table.upsert(make_df(spark, SCHEMA, [(0, "first")]))
    with monkeypatch.context() as patch:
        patch.setattr(files, "list_names", None)
        for batch_id in range(9):
            table.upsert(make_df(spark, SCHEMA, [(batch_id % 2, str(batch_id))]))
    assert collect_sorted(table.read()) == [(0, "8"), (1, "7")]
    assert [int(path.name) for path in sorted(tmp_path.iterdir())] == [
        0,
        12,
        13,
        14,
        15,
    ]


def test_fingerprint_detects_modified_file_with_same_size(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("10")
    os.utime(tmp_path / "prices.csv", (0, 0))
    original_fingerprint = files.compute_fingerprint(spark, str(tmp_path))
    assert files.compute_fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "prices.csv").write_text("20")
    assert files.compute_fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    dfs = [
        spark.read.parquet(str(tmp_path / "mine")),
        materialize(spark.range(3)),
        materialize(spark.range(3)),
    ]
    with short_lived_tables():
        dfs.append(materialize(spark.range(3)))
    release(dfs[0])
    release(dfs[2])
    assert [files.exists(spark, df.inputFiles()[0]) for df in dfs] == [
        True,
        True,
        False,
        False,
    ]


def test_self_cleaning_deletes_intermediate_tables_and_keeps_result(spark):
    intermediate_dfs = []

    @self_cleaning
    def double_ids(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert collect_sorted(double_ids(spark.range(3))) == [(0,), (2,), (4,)]
    assert not files.exists(spark, intermediate_dfs[0].inputFiles()[0])


def test_join_does_not_shuffle_bucketed_scratch_table(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = spark.range(0, 100, 2).join(
            materialize(spark.range(100), bucket_by="id"), "id"
        )
        assert get_executed_plan(joined_df).count("Exchange") == 1
        assert joined_df.count() == 50


def test_failed_write_leaves_merge_table_unchanged(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.overwrite(make_df(spark, SCHEMA, [(1, "a")]))
    for write in (table.upsert, table.overwrite):
        with pytest.raises(JOB_FAILURE_EXCEPTIONS):
            write(create_failing_df(spark))
        assert collect_sorted(table.read()) == [(1, "a")]
    table.upsert(make_df(spark, SCHEMA, [(2, "b")]))
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3))
    assert {Path(path).parent.parent.name for path in materialized_df.inputFiles()} == {
        Path(checkpoint_dir).name
    }


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "step")
