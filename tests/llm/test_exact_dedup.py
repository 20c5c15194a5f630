import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from marketmart.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from marketmart.llm.groups import aggregate_salted, join_salted_aggregates, add_salt
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_documents,
    random_strings,
    with_conflicting_columns,
)
from tests.support import collect_sorted, settings


@pytest.mark.parametrize("ignore_case", [True, False])
def test_duplicate_groups_match_python_reference(spark, as_if_large, ignore_case):
    # Radix digits of 1, 16 and 256 bytes split multibyte characters and align exactly with the ends of some texts.
    suffixes = random_strings([*"aAéÉ\0 "], 150, longest=3)
    texts = [
        "x" * prefix_length + suffix
        for prefix_length in (0, 15, 16, 272)
        for suffix in suffixes
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[
            (
                re.sub("[A-Z]", lambda match: match[0].lower(), text)
                if ignore_case
                else text
            )
        ].append(doc_id)
    expected = sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    )
    assert (
        collect_sorted(
            group_exact_duplicates(
                make_numbered_documents(spark, texts), ignore_case, digit_bytes=1
            )
        )
        == expected
    )


def test_long_texts_are_compared_in_full(spark):
    long_text = "ab " * 500_000
    result_df = group_exact_duplicates(
        make_numbered_documents(
            spark,
            [long_text + "x", long_text + "y", long_text.upper() + "X", long_text],
        )
    )
    assert collect_sorted(result_df, "doc_id", "keep_id") == [
        (0, 2),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_keeps_one_row_per_group_with_tied_or_null_ids(spark):
    rows = [*EDGE_CASE_ROWS[:-1], (None, "no ID here"), (None, "twice")]
    result_df = group_exact_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept", "size", "last")
    )
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted(
        result_df.filter("group_size > 1"), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 8, 3, False),
        (-4, 3, 2, False),
        (3, 3, 2, True),
        (8, 8, 3, False),
        (8, 8, 3, True),
    ]
    assert collect_sorted(result_df.filter("group_size = 1 AND kept"), "keep_id") == [
        (5,),
        (6,),
        (6,),
        (7,),
    ]


def test_retained_rows_are_unchanged(spark):
    deduped_df = drop_exact_duplicates(
        documents(
            spark,
            [(1, "Text"), (2, "TEXT"), (2, "other"), (3, ""), (4, None), (4, None)],
        )
    )
    assert collect_sorted(deduped_df) == [(2, "TEXT"), (2, "other"), (4, None)]


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(documents(spark, [])).collect() == []


def test_salting_spreads_hot_key_across_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        salted_df = add_salt(
            spark.range(30_000).withColumn("key", expr("if(id % 2 = 0, -1, id)")), "id"
        )
        joined_df = join_salted_aggregates(
            salted_df,
            aggregate_salted(salted_df, ["key"], count("*").alias("size")),
            ["key"],
        )
        hot_rows_by_partition = dict(
            joined_df.groupBy(spark_partition_id())
            .agg(count_if(col("size") == 15_000))
            .collect()
        )
    assert sum(hot_rows_by_partition.values()) == 15_000
    assert max(hot_rows_by_partition.values()) < 15_000 / 5
