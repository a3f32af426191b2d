"""Profiling and load jobs against their reference SQL, on the smallest and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys; jobs that must refuse
repeated keys are checked for the refusal instead.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root
from stagecraft.operators.constraints import ConstraintViolation
from stagecraft.plans import load, profiling

PAIRS = {
    "audit_missing_values": (profiling.audit_missing_values, profiling.MISSING_VALUES_SQL),
    "placeholder_audit": (profiling.placeholder_audit, profiling.PLACEHOLDER_TOKENS_SQL),
    "infer_nullability": (profiling.infer_nullability, profiling.NULLABILITY_SQL),
    "blank_kinds_breakdown": (profiling.blank_kinds_breakdown, profiling.BLANK_KINDS_SQL),
    "blank_brand_rows": (profiling.blank_brand_rows, profiling.BLANK_BRAND_ROWS_SQL),
    "missing_dob_customers": (profiling.missing_dob_customers, profiling.MISSING_DOB_SQL),
    "flag_value_audit": (profiling.flag_value_audit, profiling.FLAG_VALUES_SQL),
    "row_counts": (profiling.row_counts, profiling.ROW_COUNTS_SQL),
    "key_uniqueness": (profiling.key_uniqueness, profiling.KEY_UNIQUENESS_SQL),
    "duplicate_rows": (profiling.duplicate_rows, profiling.DUPLICATE_ROWS_SQL),
    "candidate_keys": (profiling.candidate_keys, profiling.CANDIDATE_KEYS_SQL),
    "check_primary_keys": (profiling.check_primary_keys, profiling.CHECK_PRIMARY_KEYS_SQL),
    "check_not_null": (profiling.check_not_null, profiling.CHECK_NOT_NULL_SQL),
    "check_type_limits": (profiling.check_type_limits, profiling.CHECK_TYPE_LIMITS_SQL),
    "column_distinct_counts": (profiling.column_distinct_counts, profiling.COLUMN_DISTINCT_COUNTS_SQL),
    "address_postcode_dependency": (profiling.address_postcode_dependency, profiling.ADDRESS_POSTCODE_SQL),
    "product_attribute_dependency": (profiling.product_attribute_dependency, profiling.PRODUCT_ATTRIBUTE_SQL),
    "product_variants": (profiling.product_variants, profiling.PRODUCT_VARIANTS_SQL),
    "product_rows_for_id": (profiling.product_rows_for_id, profiling.PRODUCT_ROWS_FOR_ID_SQL),
    "postcode_conflict_pairs": (profiling.postcode_conflict_pairs, profiling.POSTCODE_CONFLICT_PAIRS_SQL),
    "orphan_customer_keys": (profiling.orphan_customer_keys, profiling.ORPHAN_CUSTOMER_KEYS_SQL),
    "orphan_transactions": (profiling.orphan_transactions, profiling.ORPHAN_TRANSACTIONS_SQL),
    "same_day_customer_repeats": (profiling.same_day_customer_repeats, profiling.SAME_DAY_REPEATS_SQL),
    "address_sharing_report": (profiling.address_sharing_report, profiling.ADDRESS_SHARING_SQL),
    "customer_duplicate_candidates": (profiling.customer_duplicate_candidates, profiling.CUSTOMER_DUPLICATES_SQL),
    "import_and_check_keys": (profiling.import_and_check_keys, profiling.IMPORT_AND_CHECK_KEYS_SQL),
    "load_products_id_corr": (load.load_products_id_corr, load.PRODUCTS_ID_CORR_SQL),
    "load_products": (load.load_products, load.PRODUCTS_SQL),
    "load_addresses": (load.load_addresses, load.ADDRESSES_SQL),
    "load_customers": (load.load_customers, load.CUSTOMERS_SQL),
    "load_transactions": (load.load_transactions, load.TRANSACTIONS_SQL),
    "assign_product_keys": (load.assign_product_keys, load.PRODUCT_KEYS_SQL),
    "assign_address_keys": (load.assign_address_keys, load.ADDRESS_KEYS_ASSIGNED_SQL),
    "update_product_keys_strict": (load.update_product_keys_strict, load.STRICT_PRODUCT_KEYS_SQL),
    "product_key_fanout": (load.product_key_fanout, load.PRODUCT_KEY_FANOUT_SQL),
    "infer_missing_customers": (load.infer_missing_customers, load.PLACEHOLDER_CUSTOMERS_SQL),
    "product_price_drift": (load.product_price_drift, load.PRODUCT_PRICE_DRIFT_SQL),
    "reconcile_load_counts": (load.reconcile_load_counts, load.RECONCILE_LOAD_COUNTS_ORACLE_SQL),
    "denormalize_round_trip": (load.denormalize_round_trip, load.DENORMALIZED_SALES_SQL),
    "customer_round_trip": (load.customer_round_trip, load.CUSTOMER_ROUND_TRIP_SQL),
}

# Loads that refuse repeated staged ids, which the odd tables contain.
REFUSE_REPEATED_IDS = {"load_customers", "load_transactions"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, scale):
    source = os.path.join(data_root(), scale)
    job, sql = PAIRS[name]
    if scale == "odd" and name in REFUSE_REPEATED_IDS:
        with pytest.raises(ConstraintViolation):
            job(spark, source)
        return
    assert_same_rows(job(spark, source), sql, source)


def test_normalize_model_writes_five_tables(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "model")
    counts = load.normalize_model(spark, source, out)
    assert_same_rows(counts, load.NORMALIZED_COUNTS_SQL, source)
    assert sorted(os.listdir(out)) == ["_commit", "addresses", "customers", "products", "products_id_corr", "transactions"]


def test_normalize_model_is_repeatable(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    first = load.normalize_model(spark, source, os.path.join(scratch, "a"))
    second = load.normalize_model(spark, source, os.path.join(scratch, "b"))
    assert sorted(first.collect()) == sorted(second.collect())
    for table in ["products", "addresses", "customers", "transactions"]:
        a = spark.read.parquet(os.path.join(scratch, "a", table))
        b = spark.read.parquet(os.path.join(scratch, "b", table))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_normalize_model_writes_nothing_on_odd_tables(spark, scratch):
    source = os.path.join(data_root(), "odd")
    out = os.path.join(scratch, "model")
    with pytest.raises(ConstraintViolation):
        load.normalize_model(spark, source, out)
    assert not os.path.exists(out)


def test_validate_model_reports_odd_tables(spark):
    source = os.path.join(data_root(), "odd")
    found = {(r.table_name, r.rule) for r in load.validate_model(spark, source).collect()}
    assert ("customers", "primary_key") in found and ("transactions", "primary_key") in found
    assert load.validate_model(spark, os.path.join(data_root(), "sf0.001")).count() == 0
