"""Semantic edge cases of keys, blanks, orphans, flags, placeholders and constraints."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stagecraft.operators import profile
from stagecraft.operators.constraints import (
    ConstraintViolation,
    assert_valid,
    check_foreign_key,
    check_primary_key,
    check_type_limits,
    validate_tables,
)
from stagecraft.operators.keys import attach_keys, number_tuples
from stagecraft.operators.normalize import add_unknown_member, infer_missing_members, split_subentity
from stagecraft.operators.relational import DuplicateMatchError, conflict_pairs, except_distinct, order_by, update_from
from stagecraft.plans.load import RetailLoad
from stagecraft.plans.model import CUSTOMER_ORIG, CUSTOMERS, PLACEHOLDER_CUSTOMER, TARGETS, TRANSACTION_ORIG
from stagecraft.functions.columns import flag_to_boolean
from stagecraft.sources.staging import import_file
from stagecraft.sources.tables import write_tables_together


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_keys_follow_sort_order_with_null_last(spark, partitions):
    df = spark.createDataFrame([("a",), (None,), ("",), ("B",), ("a",)], "k string").repartition(partitions)
    numbered = number_tuples(df, ["k"], "id", partitions=partitions)
    assert {r.k: r.id for r in numbered.df.collect()} == {"": 1, "B": 2, "a": 3, None: 4}
    assert numbered.count == 4


def test_keys_are_dense_under_any_partitioning(spark):
    rows = [(i % 97, f"v{i % 13}") for i in range(5000)]
    for partitions in [1, 4, 16]:
        df = spark.createDataFrame(rows, "a int, b string").repartition(partitions)
        keys = sorted(r.id for r in number_tuples(df, ["a", "b"], "id", partitions=partitions).df.collect())
        assert keys == list(range(1, len(set(rows)) + 1))


def test_null_attributes_get_a_key_unless_matching_is_strict(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "p int, brand string")
    numbered = number_tuples(df, ["p", "brand"], "key")
    safe = sorted(r.key for r in attach_keys(df, numbered).collect())
    strict = sorted(r.key for r in attach_keys(df, numbered, null_safe=False, default=0).collect())
    assert safe == [1, 2] and strict == [0, 0]


def test_shared_address_is_held_once(spark):
    df = spark.createDataFrame([(1, "1 Main St", "0800"), (2, "1 Main St", "0800")], "id int, address string, postcode string")
    keyed = attach_keys(df, number_tuples(df, ["address", "postcode"], "address_id"), ["address", "postcode"])
    parent, dimension = split_subentity(keyed, "address_id", ["address", "postcode"])
    assert dimension.count() == 1
    assert {r.address_id for r in parent.collect()} == {1}


def test_blank_and_token_are_different_kinds(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("n/a",)], "t string")
    audit = profile.missing_value_audit({"x": df}).collect()
    assert [(r.column_name, r.missing) for r in audit] == [("t", 2)]
    tokens = profile.placeholder_audit({"x": df}, ["n/a"]).collect()
    assert [(r.column_name, r.token, r.occurrences) for r in tokens] == [("t", "n/a", 1)]
    kinds = profile.blank_kinds({"x": df}).collect()[0]
    assert (kinds.nulls, kinds.empties, kinds.whitespace_only, kinds.na_tokens, kinds.edge_spaces) == (1, 1, 1, 1, 0)


def test_csv_import_keeps_leading_zeros_and_empty_strings(spark, scratch):
    path = os.path.join(scratch, "customers.csv")
    header = ",".join(CUSTOMER_ORIG.names)
    # A made-up customer row for the test.
    row = '7,Ann,"",F,1990-01-02,\\N,n/a,Mass,N,Yes,1 Main St,0800,NSW,Australia,3'
    with open(path, "w") as f:
        f.write(header + "\n" + row + "\n")
    got = import_file(spark, path, CUSTOMER_ORIG, "csv").collect()[0]
    assert got.postcode == "0800" and got.last_name == "" and got.job_title is None and got.customer_id == 7


def test_dependency_groups_and_conflict_pairs(spark):
    df = spark.createDataFrame(
        [(1, "A", "S", "C", "1"), (2, "A", "S", "C", "2"), (3, "A", "S", "C", None)],
        "customer_id int, address string, state string, country string, postcode string",
    )
    pairs = conflict_pairs(df, ["address", "state", "country"], "postcode", carry=["customer_id"]).collect()
    assert sorted((r.left_customer_id, r.right_customer_id) for r in pairs) == [(1, 2), (2, 1)]
    groups = profile.dependency_check(df, ["address", "state", "country"], ["postcode"]).collect()
    assert [(g.variants, g.rows) for g in groups] == [(3, 3)]


def test_conflict_pairs_equal_the_self_join_on_random_rows(spark):
    import random

    rnd = random.Random(7)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.choice(["s", None]), rnd.choice(["1", "2", "3", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_id int, address string, state string, postcode string")
    got = conflict_pairs(df, ["address", "state"], "postcode", carry=["customer_id"])
    got_pairs = sorted((r.left_customer_id, r.right_customer_id) for r in got.collect())
    want = sorted(
        (a[0], b[0])
        for a in rows
        for b in rows
        if None not in (a[1], a[2], a[3], b[1], b[2], b[3]) and a[1] == b[1] and a[2] == b[2] and a[3] != b[3]
    )
    assert got_pairs == want


def test_orphans_set_difference_and_foreign_key(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(2,)], "k int")
    orphans = {(r.k, r.rows) for r in profile.orphan_keys(child, parent, "k").collect()}
    assert orphans == {(None, 1), (1, 2)}
    assert check_foreign_key(child, parent, ["k"]).count() == 2
    assert except_distinct(child, parent).count() == 2
    dimension = spark.createDataFrame([(2, "x")], "k int, name string")
    added = infer_missing_members(dimension, child, "k", {"name": "UNKNOWN"}).collect()
    assert [(r.k, r.name) for r in added] == [(1, "UNKNOWN")]


def test_flags_use_exact_match(spark):
    df = spark.createDataFrame([("Y",), ("y",), ("",), (None,)], "f string")
    assert [r.b for r in df.select(flag_to_boolean(F.col("f"), "Y").alias("b")).collect()] == [True, False, False, None]


def test_placeholder_birth_date_survives_parquet(spark, scratch):
    keys = spark.createDataFrame([(5034,)], "customer_id bigint")
    dimension = spark.createDataFrame([], CUSTOMERS.schema)
    placeholders = infer_missing_members(dimension, keys, "customer_id", PLACEHOLDER_CUSTOMER)
    path = os.path.join(scratch, "customers")
    placeholders.write.parquet(path)
    row = spark.read.parquet(path).collect()[0]
    assert row.dob == datetime.date(1, 1, 1) and row.address_id == -1 and row.first_name == "UNKNOWN"
    assert row.deceased_indicator is False and row.last_name == ""


def test_unknown_member_is_added_once(spark):
    dimension = spark.createDataFrame([(1, "x")], "id int, name string")
    once = add_unknown_member(dimension, "id", -1, {"name": "UNKNOWN"})
    twice = add_unknown_member(once, "id", -1, {"name": "UNKNOWN"})
    assert sorted(r.id for r in twice.collect()) == [-1, 1]


def test_constraint_violations_block_the_write(spark, scratch):
    spec = TARGETS["transactions"]
    rows = [
        (1, 1, 1, datetime.date(2025, 1, 1), True, "Approved", Decimal("1.00"), None),
        (1, 1, 1, datetime.date(2025, 1, 1), True, "Approved", Decimal("1.00"), None),
        (2, 1, None, datetime.date(2025, 1, 1), True, "A" * 17, Decimal("1.00"), None),
    ]
    facts = spark.createDataFrame(rows, spec.schema)
    wide = spark.createDataFrame([(3, Decimal(10**14))], "transaction_id bigint, list_price decimal(20,2)")
    assert check_primary_key(facts, ["transaction_id"]).collect()[0].rows == 2
    limits = {r.column_name: r.over_limit for r in check_type_limits(facts, {"order_status": 16}).collect()}
    assert limits == {"order_status": 1}
    from stagecraft.spec import TableSpec, typed

    price_spec = TableSpec("prices", (typed("transaction_id", "bigint", False), typed("list_price", "decimal(16,2)", False)))
    price_violations = validate_tables({"prices": wide}, {"prices": price_spec}).collect()
    assert [(v.rule, v.column_name) for v in price_violations] == [("precision", "list_price")]
    tables = {"transactions": facts}
    specs = {"transactions": spec.__class__(spec.name, spec.columns, spec.primary_key)}
    found = {(r.rule, r.column_name) for r in validate_tables(tables, specs).collect()}
    assert {("primary_key", "transaction_id"), ("not_null", "customer_id"), ("length", "order_status")} <= found
    out = os.path.join(scratch, "model")
    with pytest.raises(ConstraintViolation):
        assert_valid(validate_tables(tables, specs))
        write_tables_together(spark, tables, out)
    assert not os.path.exists(out)


def test_update_from_refuses_several_matches(spark):
    target = spark.createDataFrame([(1, 0)], "k int, v int")
    source = spark.createDataFrame([(1, 5), (1, 6)], "k int, v int")
    with pytest.raises(DuplicateMatchError):
        update_from(target, source, ["k"], {"v": "v"})
    single = spark.createDataFrame([(1, None)], "k int, v int")
    assert update_from(target, single, ["k"], {"v": "v"}).collect()[0].v is None


def test_order_by_sorts_null_last_by_code_point(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("é",), ("e",)], "s string")
    assert [r.s for r in order_by(df, ["s"]).collect()] == ["B", "b", "e", "é", None]


def test_empty_staging_loads_only_the_unknown_address(spark):
    tx = spark.createDataFrame([], TRANSACTION_ORIG.schema)
    cu = spark.createDataFrame([], CUSTOMER_ORIG.schema)
    load = RetailLoad(tx, cu)
    tables = load.tables()
    assert {n: df.count() for n, df in tables.items()} == {
        "products_id_corr": 0, "products": 0, "addresses": 1, "customers": 0, "transactions": 0,
    }
    assert load.violations().count() == 0
    assert profile.missing_value_audit({"transaction_orig": tx}).count() == 0


def test_orphan_row_count_matches_row_level_check(spark):
    from stagecraft.operators.constraints import count_orphan_rows

    child = spark.createDataFrame([(1,)] * 50 + [(3,), (None,), (2,)], "k int")
    parent = spark.createDataFrame([(2,)], "k int")
    assert count_orphan_rows(child, parent, ["k"]).collect()[0].violations == check_foreign_key(child, parent, ["k"]).count() == 51
