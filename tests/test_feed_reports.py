"""Reports on the sale feed and on normal forms, against plain Python over the same rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from stagecraft.functions.text import fold_value, folded
from stagecraft.plans import feed, profiling
from stagecraft.plans.model import CUSTOMER_ORIG, TRANSACTION_ORIG
from stagecraft.sources.feed import FEED_FIELDS
from stagecraft.sources.staging import read_staging
from test_feed import expected_line


@pytest.fixture(params=["sf0.001", "odd"])
def source(request):
    return os.path.join(data_root(), request.param)


def feed_lines(spark, source):
    """(file, line number, reason or None, sale as a dict or None) of every data line that is not blank."""
    for row in feed.read_feed(spark, source).distinct().collect():
        result = expected_line(row.line) if row.line_no > 1 else "skip"
        if result != "skip":
            yield row.file_name, row.line_no, result[0], result[1] and dict(zip(FEED_FIELDS, result[1]))


def staged_sales(spark, source):
    sales = defaultdict(list)
    for row in read_staging(spark, source, TRANSACTION_ORIG).select(*FEED_FIELDS).collect():
        sales[row.transaction_id].append(tuple(row))
    return sales


def test_manifest_report(spark, source):
    announced = defaultdict(list)
    for row in feed.read_manifest(spark, source).collect():
        announced[row.file_name].append((row.delivered_at, row.expected_lines is not None, row.expected_lines or 0))
    lines = Counter()
    for row in feed.read_feed(spark, source).collect():
        lines[row.file_name] += row.line_no > 1
    outcomes = Counter((name, reason is None) for name, _, reason, _ in feed_lines(spark, source))
    expected = set()
    for name in announced.keys() | lines.keys():
        _, known, claimed = max(announced.get(name, [(None, False, 0)]))
        if name not in lines:
            status = "missing"
        elif name not in announced:
            status = "unannounced"
        else:
            status = ("match" if claimed == lines[name] else "mismatch") if known else "unknown"
        expected.add((name, name in announced, name in lines, claimed if known else None, lines[name], outcomes[name, True], outcomes[name, False], status))
    found = [tuple(row) for row in feed.reconcile_feed_manifest(spark, source).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_conflicts_with_staged_sales(spark, source):
    staged = staged_sales(spark, source)
    expected = {
        (name, number, sale["transaction_id"], any(tuple(sale.values()) != other for other in staged[sale["transaction_id"]]))
        for name, number, reason, sale in feed_lines(spark, source)
        if reason is None and sale["transaction_id"] in staged
    }
    found = [tuple(row) for row in feed.feed_staged_conflicts(spark, source).collect()]
    assert len(found) == len(expected) and set(found) == expected and expected


def test_late_sales(spark, source):
    expected = set()
    for name, number, reason, sale in feed_lines(spark, source):
        if reason is None:
            digits = re.search(r"[0-9]{8}", name).group()
            sent = date(int(digits[:4]), int(digits[4:6]), int(digits[6:]))
            late = (sent - sale["transaction_date"]).days
            if late > feed.LATE_AFTER_DAYS:
                expected.add((name, number, sale["transaction_id"], sale["transaction_date"], sent, late))
    assert {tuple(row) for row in feed.feed_late_rows(spark, source).collect()} == expected


def test_sales_sent_more_than_once(spark, source):
    staged, versions = staged_sales(spark, source), defaultdict(list)
    for name, _, reason, sale in feed_lines(spark, source):
        if reason is None:
            versions[sale["transaction_id"]].append((name, tuple(sale.values())))
    expected = {
        (key, len(sent), len({sale for _, sale in sent}), min(sent)[0], max(name for name, _ in sent), key in staged)
        for key, sent in ((key, sorted(sent, key=lambda version: version[0])) for key, sent in versions.items())
        if len(sent) > 1
    }
    assert {tuple(row) for row in feed.feed_duplicate_transactions(spark, source).collect()} == expected


def test_normal_forms(spark, source):
    expected = set()
    for spec, key, left, right in [
        (TRANSACTION_ORIG, "transaction_id", ["product_id"], ["brand", "product_line", "product_class", "product_size"]),
        (CUSTOMER_ORIG, "customer_id", ["address", "state", "country"], ["postcode"]),
    ]:
        rows = read_staging(spark, source, spec).collect()
        ids = [row[key] for row in rows]
        unique = None not in ids and len(set(ids)) == len(ids)
        surplus = len(rows) - len(set(map(tuple, rows)))
        groups = defaultdict(set)
        for row in rows:
            groups[tuple(row[c] for c in left)].add(tuple(row[c] for c in right))
        holds = all(len(group) == 1 for group in groups.values())
        second = surplus == 0 and unique
        expected.add((spec.name, unique, surplus, surplus == 0, second, holds, False, second and not holds))
    assert {tuple(row) for row in profiling.normal_form_report(spark, source).collect()} == expected


def test_folding_is_the_same_for_plain_and_other_texts(spark):
    texts = [None, "", " ", "A b\n", "\x1c\x1fQ\x00\x0b", "x\x7fY", " Straße ", "é ", "É", "İ", "KK"]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select("text", folded(F.col("text")).alias("folded")).collect()
    assert {row.text: row.folded for row in found} == {text: fold_value(text) for text in texts}


def test_load_after_the_feed_holds_every_sale_and_customer(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    used = {key: sale[2] for key, (sale, *_) in staged_sales(spark, source).items()}
    latest = sorted(((name, number, sale) for name, number, reason, sale in feed_lines(spark, source) if reason is None), key=lambda line: line[:2])
    used |= {sale["transaction_id"]: sale["customer_id"] for _, _, sale in latest}
    known = {row.customer_id for row in read_staging(spark, source, CUSTOMER_ORIG).select("customer_id").collect()}
    counts = {row[0]: row[1] for row in feed.normalize_with_feed(spark, source, f"{scratch}/load").collect()}
    assert counts["transactions"] == len(used)
    assert counts["customers"] == len(known | set(used.values()))
    assert counts["products"] == counts["products_id_corr"]
