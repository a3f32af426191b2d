"""Clusters, text folding and streaming jobs against plain Python or batch equivalents."""

from __future__ import annotations

import os
import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from stagecraft.operators.graph import connected_components
from stagecraft.plans import feed, profiling
from stagecraft.plans.model import CUSTOMER_ORIG, STAGING
from stagecraft.sources.staging import read_staging
from stagecraft.streaming import feed_stream


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_connected_components_on_random_graph(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(350)] + [(i, i + 1) for i in range(500, 560)]
    uf = UnionFind()
    for a, b in edges:
        if a != b:
            uf.union(a, b)
    want = {n: uf.find(n) for n in list(uf.parent)}
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    source = os.path.join(data_root(), scale)
    rows = read_staging(spark, source, CUSTOMER_ORIG).collect()
    uf = UnionFind()
    groups = defaultdict(set)
    for r in rows:
        if None not in (r.first_name, r.last_name, r.dob) and r.first_name != "" and r.last_name != "":
            groups[("p", r.first_name, r.last_name, r.dob)].add(r.customer_id)
        if None not in (r.last_name, r.address, r.postcode, r.state, r.country) and r.last_name != "":
            groups[("h", r.last_name, r.address, r.postcode, r.state, r.country)].add(r.customer_id)
    for ids in groups.values():
        ids = sorted(ids)
        for other in ids[1:]:
            uf.union(ids[0], other)
    members = defaultdict(set)
    for node in list(uf.parent):
        members[uf.find(node)].add(node)
    want = {(n, root, len(ms)) for root, ms in members.items() if len(ms) >= 2 for n in ms}
    got = {tuple(r) for r in profiling.customer_identity_clusters(spark, source).collect()}
    assert got == want


def fold(value):
    return unicodedata.normalize("NFC", value).strip().casefold()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_text_variants_match_python(spark, scale):
    source = os.path.join(data_root(), scale)
    want = {}
    for name, spec in STAGING.items():
        rows = read_staging(spark, source, spec).select(*spec.text_columns).collect()
        for c in spec.text_columns:
            raw = defaultdict(lambda: [set(), 0])
            for r in rows:
                v = r[c]
                if v is None:
                    continue
                entry = raw[fold(v)]
                entry[0].add(v)
                entry[1] += 1
            for norm, (values, count) in raw.items():
                if len(values) > 1:
                    want[(name, c, norm)] = (tuple(sorted(values, key=lambda s: s.encode("utf-8"))), count)
    got = {(r.table_name, r.column_name, r.normalized): (tuple(r.raw_values), r.rows) for r in profiling.text_variant_audit(spark, source).collect()}
    assert got == want


def _landing(spark, source, folder, files):
    lines = feed.read_feed(spark, source)
    for name in files:
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name.replace(".csv", "")))


def test_stream_restart_resumes_to_the_batch_result(spark, scratch):
    source = os.path.join(data_root(), "sf0.01")
    files = [r.file_name for r in feed.read_feed(spark, source).select("file_name").distinct().orderBy("file_name").collect()]
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    _landing(spark, source, landing, files[:2])
    stream = feed_stream.feed_line_stream(spark, landing + "/*", files_per_trigger=1)
    feed_stream.stream_current_versions(stream, work)
    _landing(spark, source, landing, files[2:])
    restarted = feed_stream.feed_line_stream(spark, landing + "/*", files_per_trigger=1)
    sink = feed_stream.stream_current_versions(restarted, work)
    got = sink.read(spark).select(*feed_stream.CURRENT_COLUMNS)
    want = feed.latest_versions(feed.valid_feed(spark, source)).select(*feed_stream.CURRENT_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    quarantine = feed_stream.read_quarantine(spark, work)
    parsed = feed.parse_lines(feed.read_feed(spark, source)).where("reason is not null").select(*quarantine.columns)
    assert quarantine.exceptAll(parsed).count() == 0 and parsed.exceptAll(quarantine).count() == 0


def test_stream_daily_totals_and_file_status_match_batch(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    current = feed.latest_versions(feed.valid_feed(spark, source))
    want = current.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.when(F.col("order_status") == "Approved", 1).otherwise(0)).cast("bigint").alias("approved_sales"),
        F.sum(F.when(F.col("online_order"), 1).otherwise(0)).cast("bigint").alias("online_sales"),
        F.sum("list_price").cast("decimal(26,2)").alias("list_total"),
    )
    got = feed_stream.stream_feed_daily_totals(spark, source, os.path.join(scratch, "totals"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    status = feed_stream.stream_feed_file_status(spark, source, os.path.join(scratch, "status"))
    parsed = feed.parse_lines(feed.read_feed(spark, source)).select("file_name", F.coalesce("reason", F.lit("valid")).alias("reason"))
    expected = parsed.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    assert status.exceptAll(expected).count() == 0 and expected.exceptAll(status).count() == 0


def test_small_feed_files_share_a_micro_batch(spark, scratch):
    lines = spark.createDataFrame([(f"f{i}.csv", 2, "not a sale") for i in range(5)], feed_stream.FEED_SCHEMA)  # made up for this test
    lines.repartitionByRange(5, "file_name").write.parquet(os.path.join(scratch, "transaction_feed.parquet"))
    status = feed_stream.stream_feed_file_status(spark, scratch, os.path.join(scratch, "status"))
    assert {(r.file_name, r.reason, r.lines) for r in status.collect()} == {(f"f{i}.csv", "field_count", 1) for i in range(5)}
    assert len([name for name in os.listdir(os.path.join(scratch, "status", "file_status")) if name.startswith("batch_id=")]) == 1


def test_daily_totals_retract_a_version_that_a_later_batch_replaces(spark, scratch):
    sale = "1,7,3,{},true,{},Solex,Road,low,small,{},1.00"  # made up for this test
    landing = os.path.join(scratch, "landing")
    for name, line in (("a", sale.format("2017-01-01", "Approved", "10.00")), ("b", sale.format("2017-01-02", "Cancelled", "12.50"))):
        spark.createDataFrame([(name, 2, line)], feed_stream.FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
        log = feed_stream.stream_daily_totals(feed_stream.feed_line_stream(spark, landing + "/*"), os.path.join(scratch, "work"))
    assert sorted(r.sign for r in log.read(spark).collect()) == [-1, 1, 1]
    totals = feed_stream.totals_from_deltas(log.read(spark)).collect()
    assert [(str(r.transaction_date), r.sales, r.approved_sales, r.online_sales, str(r.list_total)) for r in totals] == [("2017-01-02", 1, 0, 1, "12.50")]
