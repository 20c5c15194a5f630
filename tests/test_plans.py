from pathlib import Path

import pyarrow as pa
import pytest

from marketmart.gold.build import build_gold
from marketmart.gold.dimensions import build_key_lookups
from marketmart.gold.fact import FACT_TABLE, fact_order_items
from marketmart.plans import queries
from marketmart.plans.rebuild import (
    MALFORMED_RECORDS,
    QUARANTINE_TABLE,
    REPORT_TABLE,
    rebuild,
)
from marketmart.plans.releases import compare_releases
from marketmart.plans.updates import (
    open_fact_table,
    merge_order_updates,
    open_orders_table,
    refresh_fact,
)
from marketmart.plans.warehouse import Warehouse
from marketmart.quality.gate import QualityGateError
from marketmart.rules import Calendar
from marketmart.sources import files
from marketmart.sources.tables import TableFolder, TableNotReady
from tests.marketplace import (
    item,
    make_marketplace,
    order,
    make_raw_tables,
    row,
    make_silver,
    update,
    write_csv_exports,
    write_raw_tables,
)
from tests.support import collect_sorted


def write_raw_tables_with_prices(folder, *prices):
    items = [item("o1", item_id, price=price) for item_id, price in enumerate(prices)]
    return write_raw_tables(folder, make_marketplace(order_items=items))


def read_published_prices(warehouse):
    return [
        price for (price,) in collect_sorted(warehouse.gold().read(FACT_TABLE), "price")
    ]


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def create_order_updates_df(spark, *updates):
    return make_raw_tables(spark, order_updates=list(updates)).read("order_updates")


def test_rebuild_publishes_only_when_quality_gate_passes(spark, tmp_path):
    valid_source = write_raw_tables_with_prices(tmp_path / "sound", 10)
    invalid_source = write_raw_tables_with_prices(tmp_path / "flawed", 20, -5)
    warehouse = rebuild(
        spark, valid_source, str(tmp_path / "warehouse"), source_format="parquet"
    )
    assert read_published_prices(warehouse) == [10]

    with pytest.raises(QualityGateError, match=r"negative_amounts \(1\)"):
        rebuild(spark, invalid_source, warehouse.root, source_format="parquet")
    assert read_published_prices(warehouse) == [10]
    assert collect_sorted(
        warehouse.quality.read(REPORT_TABLE).filter("is_critical = 1"), "check_name"
    ) == [("negative_amounts",)]

    for _ in range(2):
        rebuild(
            spark,
            invalid_source,
            warehouse.root,
            source_format="parquet",
            quarantine=True,
        )
        assert read_published_prices(warehouse) == [20]
        assert collect_sorted(
            warehouse.quality.read(QUARANTINE_TABLE), "price", "reason"
        ) == [(-5, "negative_amount")]


def test_catalog_does_not_expose_gold_that_failed_quality_gate(spark, tmp_path):
    def rebuild_with_prices(*prices):
        source = write_raw_tables_with_prices(tmp_path / "source", *prices)
        return rebuild(
            spark,
            source,
            str(tmp_path / "dw"),
            source_format="parquet",
            table_format="orc",
            database="dw",
        )

    def select(columns, table_name):
        return collect_sorted(
            spark.newSession().sql(f"SELECT {columns} FROM dw.{table_name}")
        )

    rebuild_with_prices()
    assert (
        select("year, price", "fact_order_items")
        == select("revenue", "order_lines")
        == []
    )
    warehouse = rebuild_with_prices(20, 30)
    with pytest.raises(QualityGateError):
        rebuild_with_prices(-5)

    assert select("year, price", "fact_order_items") == [(2017, 20), (2017, 30)]
    assert select("*", "order_lines") == [("o1", "p1", "s1", 2, 50, 0)]
    assert select("price", "silver_order_items") == [(-5,)]
    assert select("check_name", "quality_report WHERE is_critical = 1") == [
        ("negative_amounts",)
    ]
    assert {path.suffix for path in (tmp_path / "dw").rglob("part-*")} == {".orc"}
    assert warehouse.unused_gold_paths() == [warehouse.gold(1).folder]
    assert collect_sorted(
        compare_releases(warehouse.gold(1), warehouse.gold()), "revenue_change"
    ) == [(20,), (30,)]
    with pytest.raises(TableNotReady):
        warehouse.gold(3)


def test_compare_releases_uses_natural_keys_not_surrogate_keys(spark, tmp_path):
    old_release, new_release = (
        TableFolder(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    build_gold(
        make_silver(
            spark, order_items=[item("o1", 1, price=None), item("o1", 2), item("o1", 3)]
        ),
        old_release,
    )
    items = [
        item("o1", 1, price=None),
        item("o1", 2, seller="s0", price=None),
        item("o1", 4, price=7),
    ]
    sellers = [
        row("sellers", seller_id, 1000, "vila", "SP") for seller_id in ("s0", "s1")
    ]
    build_gold(make_silver(spark, order_items=items, sellers=sellers), new_release)
    assert collect_sorted(compare_releases(old_release, new_release)) == [
        ("o1", "2", "changed", "price, seller_id", 20170301, 20170301, -10),
        ("o1", "3", "removed", None, 20170301, None, -10),
        ("o1", "4", "added", None, None, 20170301, 7),
    ]


def test_rebuild_quarantines_malformed_csv_records(spark, tmp_path):
    source = write_csv_exports(tmp_path, make_marketplace())
    # Inject two malformed records: one with a non-numeric price and one that is truncated.
    malformed_lines = [",o1,2,p1,s1,2017-03-03,ten,0", ",o1,3,p1"]
    with open(tmp_path / "order_items.csv", "a", newline="") as file:
        file.write("\r\n".join([*malformed_lines, ",o1,4,p1,s1,2017-03-03,40,0"]))

    warehouse = rebuild(spark, source, str(tmp_path / "warehouse"), quarantine=True)
    assert read_published_prices(warehouse) == [10, 40]
    quarantined_rows = collect_sorted(warehouse.quality.read(MALFORMED_RECORDS))
    assert [(table, line.strip()) for table, line in quarantined_rows] == [
        ("order_items", line) for line in malformed_lines
    ]


def test_resumed_rebuild_skips_completed_tables(spark, tmp_path, monkeypatch):
    source = write_raw_tables_with_prices(tmp_path / "source", 10, 20)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    original_write_record = files.write_record

    def fail_on_fact_commit(session, path, record):
        if FACT_TABLE in path:
            raise ConnectionError
        original_write_record(session, path, record)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_record", fail_on_fact_commit)
        rebuild(spark, source, warehouse.root, source_format="parquet")
    with pytest.raises(TableNotReady):
        warehouse.gold()
    mtimes_before_resume = {
        path: mtime
        for path, mtime in get_file_mtimes(warehouse.root).items()
        if FACT_TABLE not in str(path)
    }

    rebuild(spark, source, warehouse.root, source_format="parquet", resume=True)
    mtimes_after_resume = get_file_mtimes(warehouse.root)
    assert mtimes_before_resume.items() <= mtimes_after_resume.items()
    assert read_published_prices(warehouse) == [10, 20]
    assert collect_sorted(
        warehouse.load_audit().filter("attempt = 2"), "table_name"
    ) == [(FACT_TABLE,), (REPORT_TABLE,)]

    rebuild(spark, source, warehouse.root, source_format="parquet", resume=True)
    assert get_file_mtimes(warehouse.root) == mtimes_after_resume

    write_raw_tables_with_prices(tmp_path / "source", 30)
    with pytest.raises(ValueError, match="can't be resumed"):
        rebuild(spark, source, warehouse.root, source_format="parquet", resume=True)


@pytest.mark.parametrize("arrival", [[0, 1, 2], [2, 1, 0, 1]])
def test_merge_keeps_latest_update_regardless_of_arrival_order(
    spark, tmp_path, arrival
):
    batches = [
        [
            update(9, 1, order("o1", status="approved")),
            update(1, 1, order("new", status="created")),
        ],
        [update(2, 2, order("o1", status="shipped"))],
        [update(3, 2, order("o1", status=None))],
    ]
    orders_table = open_orders_table(spark, str(tmp_path))
    orders_table.overwrite(
        make_silver(spark, orders=[order("o1"), order("untouched")]).read("orders")
    )
    for batch_index in arrival:
        merge_order_updates(
            orders_table, create_order_updates_df(spark, *batches[batch_index])
        )
    assert collect_sorted(
        orders_table.read(), "order_id", "order_status", "update_id"
    ) == [
        ("new", "created", 1),
        ("o1", None, 3),
        ("untouched", "delivered", None),
    ]


def test_refresh_fact_upserts_and_deletes_idempotently(spark, tmp_path):
    silver = make_silver(
        spark,
        orders=[order("moved"), order("dropped"), order("untouched")],
        order_items=[
            item(order_id) for order_id in ("moved", "dropped", "untouched", "late")
        ],
    )
    updates_df = create_order_updates_df(
        spark,
        update(1, 1, order("moved", bought="2018-01-01")),
        update(2, 1, order("dropped", customer="stranger")),
        update(3, 1, order("late")),
        update(4, 1, order("without items")),
    )
    key_lookups = build_key_lookups(spark, silver)
    fact_table = open_fact_table(spark, str(tmp_path / "fact"))
    orders_table = open_orders_table(spark, str(tmp_path / "orders"))
    fact_table.overwrite(fact_order_items(silver, key_lookups, Calendar()))
    initial_mtimes = get_file_mtimes(tmp_path / "fact")

    # Simulate an earlier refresh that merged the orders but failed before updating the fact table.
    merge_order_updates(orders_table, updates_df)
    for _ in range(2):
        refresh_fact(fact_table, orders_table, updates_df, silver, key_lookups)
        order_dates = collect_sorted(fact_table.read(), "order_id", "order_date_key")
        assert order_dates == [
            ("late", 20170301),
            ("moved", 20180101),
            ("untouched", 20170301),
        ]
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path / "fact").items()
