"""Tests for supplier feed merges, user erasure and schema drift detection. All records are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.frames import create_literal_df
from tallyhouse.plans import erasure, gold, silver
from tallyhouse.plans.lake import Lake
from tallyhouse.plans.suppliers import merge_offers, read_offers
from tallyhouse.quality.drift import detect_schema_drift
from tallyhouse.sources.table import Table
from tests.compare import assert_rows
from tests.rows import at, overwrite_bronze, stored_products, stored_users

HEADER = "product_id,sku,name,price,stock_qty,is_active,updated_at"


def test_latest_valid_offer_is_merged_unless_stale(spark, tmp_path, tmp_path_factory):
    feeds = {
        "b.csv": [
            f"1,,,9.00,9,,{at()}",
            f"2,,,8.00,8,,{at(days=-1)}",
            f"3,,,0.004,7,,{at()}",
            f"5,,,7,7,,{at()}",
        ],
        "a.csv": [
            f"1,,renamed,1.00,1,,{at()}",
            f"1,,renamed,10.045,,,{at()}",
            "3,,,6.00,6,,soon",
        ],
    }
    for file_name, records in feeds.items():
        (tmp_path / file_name).write_text("\n".join([HEADER, *records]))
    new_offers = [
        f'{{"product_id": 9, "name": "lid", "price": {price}, "updated_at": "{at()}"}}'
        for price in (3, 2, 1e8)
    ]
    (tmp_path / "c.json").write_text(f"[{','.join(new_offers)}]")
    receipts_df = create_literal_df(
        spark,
        [("a.csv", at(hours=1)), ("b.csv", at())],
        "file_name string, received_at timestamp",
    )

    products = Table(
        spark,
        str(tmp_path_factory.mktemp("products")),
        bucket_by="product_id",
        buckets=2,
    )
    defaults = {"name": "pan", "stock_qty": 4, "updated_at": at()}
    products.overwrite(
        stored_products(
            spark,
            defaults | {"discount_pct": Decimal("0.5")},
            defaults,
            defaults,
            defaults,
            {},
        )
    )
    for new_product_outcome in ("inserted", "updated"):
        outcomes_df = merge_offers(
            products, read_offers(spark, str(tmp_path), receipts_df)
        )
        assert_rows(
            outcomes_df,
            [(1, "updated"), (2, "stale"), (5, "updated"), (9, new_product_outcome)],
        )
        assert_rows(
            products.read().select(
                "product_id", "name", "price", "final_price", "stock_qty"
            ),
            [
                (1, "pan", Decimal("10.05"), Decimal("5.03"), None),
                *[(unchanged_id, "pan", 5, None, 4) for unchanged_id in (2, 3, 4)],
                (5, None, 7, 7, 7),
                (9, "lid", 2, 2, None),
            ],
        )


def test_interrupted_erasure_completes_on_rerun_and_leaves_no_residual_data(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.copy_of("users").overwrite(stored_users(spark, {}, {}))
    erased_events = [
        {"user_id": 1},
        {"user_id": 1, "event_id": None, "session_id": None},
        {"user_id": None, "event_id": "before sign-in", "arrived_at": at(days=1)},
        {
            "user_id": 2,
            "event_id": "before sign-in",
            "session_id": "damaged",
            "arrived_at": at(days=2),
        },
    ]
    null_id_event = dict.fromkeys(["user_id", "event_id", "session_id"])
    retained_events = [
        {"user_id": 2, "event_id": "shares the session"},
        null_id_event,
        null_id_event,
    ]
    overwrite_bronze(
        lake,
        erased_events + retained_events,
        [{"order_id": "theirs"}, {"order_id": "theirs", "user_id": 2}, {"user_id": 2}],
    )
    silver.run_silver(lake, incremental=True)
    gold.run_gold(lake)
    create_literal_df(spark, [(1,), (None,)], "user_id int").write.parquet(
        str(tmp_path / "closed")
    )

    original_write = Table._write

    def fail_after_bronze_write(table, *args, **kwargs):
        result = original_write(table, *args, **kwargs)
        if "bronze" in table.path:
            raise OSError("power cut")
        return result

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "_write", fail_after_bronze_write)
        erasure.erase_users(lake, spark.read.parquet(str(tmp_path / "closed")))
    cli.main(["erase", str(tmp_path / "closed"), "--lake", lake.root])

    def read_user_ids_from_all_files(table: Table):
        return spark.read.parquet(table.path, recursiveFileLookup=True).select(
            "user_id"
        )

    assert_rows(
        read_user_ids_from_all_files(lake.bronze_events), [(2,), (None,), (None,)]
    )
    derived_tables = [
        lake.events,
        lake.orders,
        lake.users,
        lake.sessions,
        lake.session_days,
        lake.customer_metrics,
    ]
    for table in (lake.bronze_orders, lake.copy_of("users"), *derived_tables):
        assert_rows(read_user_ids_from_all_files(table), [(2,)])
    assert (
        lake.table("progress/erasure").read().isEmpty()
        and lake.daily_revenue.read().first().order_count == 1
    )


def test_erasure_rejects_archive(spark, tiny_dir):
    with pytest.raises(ValueError, match="archive"):
        erasure.erase_users(
            Lake.over(spark, tiny_dir),
            create_literal_df(spark, [(1,)], "user_id bigint"),
        )


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    # Synthetic messages that are deliberately malformed.
    malformed_payloads = [None, "", "[{}]", '{"id": 1} x', '{"id": ', "null"]
    payloads = [
        '{"id": "x", "\\u0069d": 1.5, "ID": {"a": 1, "a": 2}}',
        '{"id": 7, "tags": null}',
        '{"tags": true}',
        "{}",
    ]
    rows = [
        (payload, at(hours=hour))
        for hour, payload in enumerate(payloads + malformed_payloads)
    ]
    messages_df = create_literal_df(spark, rows, "text string, arrived_at timestamp")
    assert_rows(
        detect_schema_drift(
            messages_df.withColumn("msg_value", F.col("text").cast("binary")),
            "id bigint, tags array<string>",
        ),
        [
            ("id", "number", "ok", 2, at(), at(hours=1)),
            ("ID", "object", "undeclared", 1, at(), at()),
            ("tags", "null", "ok", 1, at(hours=1), at(hours=1)),
            ("tags", "boolean", "wrong_type", 1, at(hours=2), at(hours=2)),
            (None, "malformed", "malformed", 6, at(hours=4), at(hours=9)),
        ],
    )
