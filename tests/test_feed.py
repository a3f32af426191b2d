"""The feed import, checked line by line against a plain Python reading of the same rules."""

from __future__ import annotations

import datetime
import os
import re
from collections import Counter
from decimal import Decimal

import pytest

from conftest import data_root
from stagecraft.plans import feed
from stagecraft.plans.model import CUSTOMER_ORIG, TRANSACTION_ORIG
from stagecraft.sources.feed import FEED_FIELDS, parse_lines
from stagecraft.sources.staging import read_staging

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)


def split_fields(body: str) -> list | None:
    """Fields of one CSV line, or None when quotes are unbalanced or misplaced."""
    fields, i, n = [], 0, len(body)
    while True:
        if i < n and body[i] == '"':
            j, parts = i + 1, []
            while True:
                k = body.find('"', j)
                if k < 0:
                    return None
                parts.append(body[j:k])
                if k + 1 < n and body[k + 1] == '"':
                    parts.append('"')
                    j = k + 2
                    continue
                j = k + 1
                break
            fields.append("".join(parts))
            if j == n:
                return fields
            if body[j] != ",":
                return None
            i = j + 1
            if i == n:
                fields.append(None)
                return fields
        else:
            k = body.find(",", i)
            segment = body[i:] if k < 0 else body[i:k]
            if '"' in segment:
                return None
            fields.append(None if segment == "" else segment)
            if k < 0:
                return fields
            i = k + 1


def integer(v, bounds):
    if v is None or not re.fullmatch(r"-?[0-9]+", v):
        return None
    x = int(v)
    return x if bounds[0] <= x <= bounds[1] else None


def price(v):
    if v is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v):
        return None
    d = Decimal(v)
    return d if abs(d) < Decimal(10) ** 14 else None


def date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return datetime.date.fromisoformat(v)
    except ValueError:
        return None


def expected_line(line: str):
    """(reason or None, typed values) for one data line, or 'skip' for an empty one."""
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return "skip"
    fields = split_fields(body)
    if fields is None or len(fields) != 12:
        return "field_count", None
    v = dict(zip(FEED_FIELDS, fields))
    checks = [
        ("transaction_id", integer(v["transaction_id"], INT64) is not None),
        ("product_id", integer(v["product_id"], INT32) is not None),
        ("customer_id", integer(v["customer_id"], INT64) is not None),
        ("transaction_date", date(v["transaction_date"]) is not None),
        ("online_order", v["online_order"] is not None and v["online_order"].lower() in ("true", "false")),
        ("order_status", v["order_status"] is not None and len(v["order_status"]) <= 16),
        ("brand", v["brand"] is None or len(v["brand"]) <= 128),
        ("product_line", v["product_line"] is None or len(v["product_line"]) <= 16),
        ("product_class", v["product_class"] is None or len(v["product_class"]) <= 16),
        ("product_size", v["product_size"] is None or len(v["product_size"]) <= 16),
        ("list_price", price(v["list_price"]) is not None),
        ("standard_cost", v["standard_cost"] is None or price(v["standard_cost"]) is not None),
    ]
    for name, ok in checks:
        if not ok:
            return name, None
    typed = (
        integer(v["transaction_id"], INT64), integer(v["product_id"], INT32), integer(v["customer_id"], INT64),
        date(v["transaction_date"]), v["online_order"].lower() == "true", v["order_status"], v["brand"],
        v["product_line"], v["product_class"], v["product_size"], price(v["list_price"]),
        price(v["standard_cost"]) if v["standard_cost"] is not None else None,
    )
    return None, typed


def check_against_python(spark, feed_df):
    expected_valid, expected_rejected = Counter(), Counter()
    for r in feed_df.collect():
        if r.line_no == 1:
            continue
        result = expected_line(r.line)
        if result == "skip":
            continue
        reason, typed = result
        if reason is None:
            expected_valid[(r.file_name, r.line_no, *typed)] += 1
        else:
            expected_rejected[(r.file_name, r.line_no, r.line, reason)] += 1
    parsed = parse_lines(feed_df)
    got_valid = Counter(tuple(x) for x in parsed.where("reason is null").select("file_name", "line_no", *FEED_FIELDS).collect())
    got_rejected = Counter(tuple(x) for x in parsed.where("reason is not null").select("file_name", "line_no", "line", "reason").collect())
    assert got_rejected == expected_rejected
    assert got_valid == expected_valid


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_python_reading(spark, scale):
    check_against_python(spark, feed.read_feed(spark, os.path.join(data_root(), scale)))


def test_parse_tricky_lines(spark):
    # Made-up extract lines covering quoting, blanks and bad values.
    lines = [
        "h",
        '1,2,3,2025-02-28,TRUE,Approved,"Comma, Inc","",,,12.50,',
        '2,2,3,2025-02-29,true,Approved,a,b,c,d,1,1',
        '3,2,3,2025-01-01,yes,Approved,a,b,c,d,1,1',
        '"4,2,3,2025-01-01,true,Approved,a,b,c,d,1,1',
        '5,2,3,2025-01-01,true,Approved,a"b,b,c,d,1,1',
        '6,2,3,2025-01-01,true,Approved,"say ""hi""",b,c,d,$1,1',
        "\r",
        "",
        '7,2,3,2025-01-01,false,' + "S" * 17 + ",a,b,c,d,1,1\r",
        ',2,3,2025-01-01,false,A,a,b,c,d,1,1',
        '8,2,3,2025-01-01,false,A,a,b,c,d,1.234,1',
        '9,2,3,2025-01-01,false,A,a,b,c,d,123456789012345,1',
        '10,99999999999,3,2025-01-01,false,A,a,b,c,d,1,1',
        '11,2,3,01/02/2025,false,A,a,b,c,d,1,1',
        '12,2,3,2025-01-01,False,A,,,,,-3.5,0.05',
    ]
    rows = [("txn_20250301_x_1.csv", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    check_against_python(spark, df)
    reasons = {r.line_no: r.reason for r in parse_lines(df).collect()}
    assert reasons == {
        2: None, 3: "transaction_date", 4: "online_order", 5: "field_count", 6: "field_count", 7: "list_price",
        10: "order_status", 11: "transaction_id", 12: "list_price", 13: "list_price", 14: "product_id",
        15: "transaction_date", 16: None,
    }


def test_import_writes_valid_and_quarantine_once(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    valid, rejected = feed.import_feed(parse_lines(feed.read_feed(spark, source)), os.path.join(scratch, "import"))
    data_lines = feed.read_feed(spark, source).where("line_no > 1").count()
    assert valid.count() + rejected.count() <= data_lines
    assert valid.join(rejected, ["file_name", "line_no"]).count() == 0


def test_upsert_rules_and_idempotence(spark, scratch):
    source = os.path.join(data_root(), "sf0.01")
    staged = read_staging(spark, source, TRANSACTION_ORIG)
    valid = feed.valid_feed(spark, source)
    merged = feed.upsert_feed(staged, valid)
    ids = merged.groupBy("transaction_id").count()
    assert ids.where("count > 1").count() == 0
    all_ids = staged.select("transaction_id").union(valid.select("transaction_id")).distinct().count()
    assert ids.count() == all_ids
    again = feed.upsert_feed(merged, valid)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    out = os.path.join(scratch, "upsert")
    first = feed.upsert_feed_transactions(spark, source, out).count()
    assert feed.upsert_feed_transactions(spark, source, out).count() == first


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_orphan_sales_match_python_reading(spark, scale):
    source = os.path.join(data_root(), scale)
    known = {r.customer_id for r in read_staging(spark, source, CUSTOMER_ORIG).select("customer_id").collect()}
    expected = Counter()
    for r in feed.read_feed(spark, source).collect():
        if r.line_no == 1:
            continue
        result = expected_line(r.line)
        if result == "skip" or result[0] is not None:
            continue
        sale = dict(zip(FEED_FIELDS, result[1]))
        if sale["customer_id"] is not None and sale["customer_id"] not in known:
            expected[(r.file_name, r.line_no, sale["transaction_id"], sale["customer_id"], sale["transaction_date"])] += 1
    got = Counter(tuple(x) for x in feed.feed_orphan_sales(spark, source).collect())
    assert got == expected
    placeholders = {r.customer_id for r in feed.feed_placeholder_customers(spark, source).collect()}
    assert placeholders == {k[3] for k in expected}


def test_very_long_lines_are_quarantined(spark):
    # Made-up broken lines: far too many fields, and one field of doubled quotes.
    lines = ["," * 300_000, '"' + '""' * 100_000 + '"']
    table = spark.createDataFrame([("txn_20260101_p000_0000.csv", i + 2, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")
    assert [r.reason for r in parse_lines(table).collect()] == ["field_count", "field_count"]


def test_feed_with_only_a_header_gives_empty_tables(spark, scratch):
    header = spark.createDataFrame([("txn_20260101_p000_0000.csv", 1, ",".join(FEED_FIELDS))], "file_name string, line_no bigint, line string")
    valid, rejected = feed.import_feed(parse_lines(header), os.path.join(scratch, "import"))
    assert valid.count() == rejected.count() == 0


def test_stream_reads_a_table_of_part_files(spark, scratch):
    from stagecraft.streaming import feed_stream

    source = os.path.join(data_root(), "sf0.001")
    spark.read.parquet(f"{source}/transaction_feed.parquet").repartition(3).write.parquet(f"{scratch}/transaction_feed.parquet")
    ours, theirs = (Counter(map(tuple, feed_stream.stream_feed_file_status(spark, d).collect())) for d in (scratch, source))
    assert ours == theirs and ours


def made_up_feed(spark, folder, files):
    """Write a staged sale 1 and a made-up feed: per file, the (id, product, brand) of its lines."""
    sale = (1, 5, 1, datetime.date(2026, 1, 1), True, "Approved", "Solex", "Road", "low", "small", Decimal("9.00"), Decimal("5.00"))
    spark.createDataFrame([sale], TRANSACTION_ORIG.schema).write.parquet(f"{folder}/transaction_orig.parquet")
    spark.createDataFrame([], CUSTOMER_ORIG.schema).write.parquet(f"{folder}/customer_orig.parquet")
    lines = [(name, 1, "header") for name in files]
    for name, sales in files.items():
        lines += [(name, i + 2, f"{key},{product},1,2026-01-02,True,Approved,{brand},Road,low,small,9.00,5.00") for i, (key, product, brand) in enumerate(sales)]
    spark.createDataFrame(lines, feed.FEED_SCHEMA).write.parquet(f"{folder}/transaction_feed.parquet")
    return folder


@pytest.fixture
def two_deliveries(spark, scratch):
    """The same staging with one feed file, and with a second one."""
    first = {"txn_20260102_p000_0000.csv": [(1, 5, "Giant"), (2, 5, "Solex")]}
    second = {"txn_20260103_p000_0000.csv": [(2, 6, "Norco"), (3, 7, "Norco")]}
    return made_up_feed(spark, f"{scratch}/a", first), made_up_feed(spark, f"{scratch}/b", first | second)


def test_merge_survives_a_stop_and_takes_later_files(spark, scratch, two_deliveries, monkeypatch):
    first, both = two_deliveries
    out = f"{scratch}/merged"
    brands = lambda df: {r.transaction_id: r.brand for r in df.collect()}
    with monkeypatch.context() as stopped:
        stopped.setattr(feed, "commit_version", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            feed.upsert_feed_transactions(spark, first, out)
    assert feed.committed_versions(spark, out) == []
    for _ in range(2):
        assert brands(feed.upsert_feed_transactions(spark, first, out)) == {1: "Giant", 2: "Solex"}
    assert len(feed.committed_versions(spark, out)) == 1
    for source in (both, first):  # the older delivery again does not undo the newer one
        assert brands(feed.upsert_feed_transactions(spark, source, out)) == {1: "Giant", 2: "Norco", 3: "Norco"}


def test_appends_repeat_no_id_or_key(spark, scratch, two_deliveries):
    first, both = two_deliveries
    ids = lambda source: sorted(r.transaction_id for r in feed.append_feed_transactions(spark, source, f"{scratch}/sales").collect())
    assert [ids(first), ids(first), ids(both)] == [[2], [], [3]]
    paths = feed.committed_versions(spark, f"{scratch}/sales")[-1].paths
    assert sorted(r.transaction_id for r in spark.read.parquet(*paths).collect()) == [1, 2, 3]
    keys = lambda source: sorted((r.product_id, r.product_id_old, r.brand) for r in feed.feed_new_product_variants(spark, source, f"{scratch}/products").collect())
    assert [keys(first), keys(first), keys(both)] == [[(2, 5, "Giant")], [], [(3, 6, "Norco"), (4, 7, "Norco")]]


def test_strict_import_writes_everything_or_nothing(spark, scratch):
    # Made-up feeds: one without and one with an invalid line, and a file that is only a header.
    header = ",".join(feed.SALE_COLUMNS)
    good = [("a.csv", 1, header), ("a.csv", 2, "1,7,1,2026-01-01,true,Approved,Velo,Road,low,small,10.00,5.00"), ("b.csv", 1, header)]
    bad = [("b.csv", 3, ",7,1,2026-01-01,true,Approved,Velo,Road,low,small,10.00,5.00"), ("b.csv", 2, "too,short")]
    for name, rows in (("good", good), ("bad", good + bad)):
        spark.createDataFrame(rows, feed.FEED_SCHEMA).write.parquet(f"{scratch}/{name}/transaction_feed.parquet")
    found = {r.file_name: tuple(r)[1:] for r in feed.strict_feed_import(spark, f"{scratch}/good", f"{scratch}/typed").collect()}
    assert found == {"a.csv": (1, 0, None, None, True), "b.csv": (0, 0, None, None, True)}
    assert [r.transaction_id for r in spark.read.parquet(f"{scratch}/typed").collect()] == [1]
    found = {r.file_name: tuple(r)[1:] for r in feed.strict_feed_import(spark, f"{scratch}/bad", f"{scratch}/none").collect()}
    assert found == {"a.csv": (1, 0, None, None, False), "b.csv": (0, 2, 2, "field_count", False)}
    assert not os.path.exists(f"{scratch}/none")
