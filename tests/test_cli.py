from pathlib import Path

import pytest

from marketmart.catalog import all_queries
from marketmart.cli import EXIT_GATE_FAILED, main
from marketmart.plans.warehouse import Warehouse
from tests.marketplace import (
    item,
    make_marketplace,
    order,
    review,
    update,
    write_csv_exports,
    write_export,
)
from tests.support import collect_sorted


def test_csv_to_measures_and_dashboards_end_to_end(spark, tmp_path, capsys):
    tables = make_marketplace(
        orders=[order("o1"), order("o2", bought="2019-05-01", delivered=None)],
        order_items=[
            item("o1", price=10),
            item("o2", 1, price=20),
            item("o2", 2, price=500),
        ],
        reviews=[review("o1", message='made up,\n"twice"')],
    )
    write_csv_exports(tmp_path, tables)
    (tmp_path / "payments.csv").rename(tmp_path / "paid.csv")
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    rebuild_args = [
        "rebuild",
        str(tmp_path),
        warehouse_dir,
        "--file",
        "payments=paid.csv",
    ]

    assert main(rebuild_args) == EXIT_GATE_FAILED
    assert "row_count_mismatch (2)" in capsys.readouterr().err
    assert main([*rebuild_args, "--last-day", "2019-12-31"]) == 0

    filter_args = ["--where", "price > 5", "--where", "price < 100"]
    assert (
        main(
            [
                "measure",
                warehouse_dir,
                "total_revenue",
                "--by",
                "year",
                *filter_args,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(output_dir)) == [(2017, 10), (2019, 20)]

    assert main(["dashboards", warehouse_dir]) == 0
    assert collect_sorted(
        Warehouse(spark, warehouse_dir).reports.read("executive_kpis", "total_revenue")
    ) == [(530,)]


def test_stream_processes_available_data_and_prints_table(spark, tmp_path, capsys):
    updates = [update(1, 1, order("o1", status="shipped")), update(2, 2, order("o1"))]
    write_export(
        tmp_path / "feeds" / "order_updates" / "1.parquet", "order_updates", updates
    )
    assert (
        main(
            [
                "stream",
                "order_status",
                str(tmp_path / "feeds"),
                str(tmp_path / "warehouse"),
            ]
        )
        == 0
    )
    assert "shipped>delivered" in capsys.readouterr().out


def test_query_output_preserves_sort_order(spark, sample_dir, capsys):
    assert main(["query", "estimate_accuracy", sample_dir]) == 0
    stdout = capsys.readouterr().out
    buckets = [
        "All",
        "Much earlier",
        "Slightly earlier",
        "Exactly on estimate",
        "Slightly late",
        "Much later",
    ]
    assert sorted(buckets, key=stdout.index) == buckets


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"| `{name}` |" not in readme] == []


def test_filter_must_start_with_column_name(capsys):
    with pytest.raises(SystemExit):
        main(["measure", "anywhere", "total_revenue", "--where", "2017 = year"])
    assert "must begin with its column" in capsys.readouterr().err
