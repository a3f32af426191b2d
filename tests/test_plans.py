"""Physical plan checks: one scan per table, pushed filters, pruned reads, no Python on hot paths."""

from __future__ import annotations

import contextlib
import io
import os
import re

from conftest import data_root

from stagecraft.operators.constraints import count_orphan_rows, validate_tables
from stagecraft.operators import profile
from stagecraft.plans import feed, load, profiling


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def node_count(plan: str, name: str) -> int:
    """Operators named ``name`` in a formatted plan (each has one numbered detail header)."""
    return len(re.findall(rf"^\(\d+\) {name}", plan, flags=re.M))


def test_missing_value_audit_scans_each_table_once(spark):
    plan = plan_of(profiling.audit_missing_values(spark, os.path.join(data_root(), "sf0.001")))
    assert node_count(plan, "Scan parquet") == 2


def test_drill_down_filter_reaches_the_scan(spark):
    plan = plan_of(profiling.product_rows_for_id(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,67)]" in plan


def test_projection_prunes_the_read(spark):
    plan = plan_of(profiling.missing_dob_customers(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<customer_id:bigint,first_name:string,last_name:string,dob:date>" in plan


def test_load_plans_stay_in_the_jvm(spark):
    source = os.path.join(data_root(), "sf0.001")
    for df in [load.load_transactions(spark, source), load.load_customers(spark, source), feed.valid_feed(spark, source)]:
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_surrogate_keys_never_use_a_single_partition(spark):
    source = os.path.join(data_root(), "sf0.001")
    loader = load.RetailLoad.from_dir(spark, source)
    for numbered in [loader.variants, loader.address_keys]:
        assert "SinglePartition" not in plan_of(numbered.df)
    assert "SinglePartition" not in plan_of(loader.transactions())


def test_small_key_map_is_broadcast_after_its_size_is_measured(spark):
    source = os.path.join(data_root(), "sf0.001")
    loader = load.RetailLoad.from_dir(spark, source)
    assert loader.variants.estimated_bytes < 10 * 1024 * 1024
    assert "BroadcastHashJoin" in plan_of(loader.transactions())


def test_reference_checks_never_broadcast_keys(spark):
    keys = spark.range(10).toDF("k")
    assert "BroadcastHashJoin" not in plan_of(count_orphan_rows(keys, keys, ["k"]))


def test_repeated_rows_are_counted_without_shuffling_them(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), (None, "x"), ("x", "x"), (None, None)], "a string, b string")
    counted = profile.duplicate_rows(df, "t")
    assert counted.first()[:] == ("t", 5, 4, 1, 1)
    dealt_by = re.search(r"hashpartitioning\((.*?)\)", plan_of(counted)).group(1)
    assert "a#" not in dealt_by and "b#" not in dealt_by


def test_merging_the_feed_never_broadcasts_ids(spark):
    source = os.path.join(data_root(), "sf0.001")
    staged, valid = load.RetailLoad.from_dir(spark, source).staged_transactions, feed.valid_feed(spark, source)
    for df in [feed.upsert_feed(staged, valid), feed.append_new_sales(staged, valid), feed.feed_placeholder_customers(spark, source)]:
        assert "BroadcastHashJoin" not in plan_of(df)


def checked_tables(monkeypatch, module) -> dict:
    seen = {}
    monkeypatch.setattr(module, "validate_tables", lambda tables, specs: seen.update(tables) or validate_tables(tables, specs))
    return seen


def test_a_load_checks_finished_tables(spark, scratch, monkeypatch):
    seen = checked_tables(monkeypatch, load)
    load.normalize_model(spark, os.path.join(data_root(), "sf0.001"), f"{scratch}/model")
    assert len(seen) == 5 and not any("Join" in plan_of(df) for df in seen.values())
