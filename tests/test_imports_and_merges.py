"""CSV and workbook imports, and merges of products and customers, on small made-up rows."""

from __future__ import annotations

import datetime
import os
from collections import Counter
from decimal import Decimal

import pytest

from conftest import data_root
from stagecraft.functions.text import fold_value
from stagecraft.plans import merge
from stagecraft.plans.model import TRANSACTION_ORIG
from stagecraft.sources.staging import read_staging
from stagecraft.sources.tables import read_committed
from stagecraft.spec import TableSpec, text, typed

# Made up to be hard to carry in a CSV file.
HARD = ['a,b', '"', 'say ""hi""', "line\nbreak", "cr\rlf\r\nend", " edges ", "", None, "\\", "\\N", "0800", "é", "é", "#x", "\t", "'", '\\"', "null"]
PAIRS = TableSpec("pairs", (typed("id", "bigint"), text("left", 50), text("right", 50), typed("day", "date")))


SALES = TableSpec("sales", (typed("id", "bigint"), typed("day", "date"), typed("online", "boolean"), text("brand", 20), typed("price", "decimal(16,2)")))


def sheets(spark, header, *rows, sheet="sales"):
    cells = [("book", sheet, i, row) for i, row in enumerate([header, *rows], 1)]
    return spark.createDataFrame(cells, "file_name string, sheet string, row_no bigint, cells array<string>")


def test_spellings_merge_into_the_best_selling_one(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    found = merge.merge_product_spellings(spark, source, f"{scratch}/m").collect()
    written = read_committed(spark, f"{scratch}/m")
    sales = read_staging(spark, source, TRANSACTION_ORIG)
    assert sum(r.sales for r in found) == sales.count() == written["transactions"].count()
    survivors = {r.product_id for r in found if r.product_id == r.kept_product_id}
    assert {r.kept_product_id for r in found} == survivors and len(survivors) < len(found)
    assert {r.product_id for r in written["products"].collect()} == survivors
    products = written["products"].join(written["products_id_corr"], "product_id").collect()
    spelled = Counter((r.product_id_old, *[fold_value(r[c] or "") for c in ("brand", "product_line", "product_class", "product_size")]) for r in products)
    assert max(spelled.values()) == 1
    assert written["transactions"].join(written["products"], "product_id", "left_anti").isEmpty()
    sold = {r.product_id: r.sales for r in found}
    assert all((-sold[r.kept_product_id], r.kept_product_id) <= (-r.sales, r.product_id) for r in found)


def test_customers_of_one_person_merge_transitively(spark):
    day = datetime.date(1980, 1, 1)
    people = [(5, "Ann", "Lee", day), (3, "Ann", "Lee", day), (3, "Anna", "Lee", day), (9, "Anna", "Lee", day), (1, "Ann", "", day), (2, "Ann", None, day), (7, "ann", "Lee", day)]
    customers = spark.createDataFrame(people, "customer_id bigint, first_name string, last_name string, dob date")
    sales = spark.createDataFrame([(1, 9), (2, 5), (2, 5), (3, 3), (4, 77), (5, None)], "transaction_id bigint, customer_id bigint")
    left, moved = merge.merge_customers(customers, sales)
    assert sorted(r.customer_id for r in left.collect()) == [1, 2, 3, 3, 7]
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted(map(tuple, moved.collect()), key=key) == [(1, 3, 9), (2, 3, 5), (2, 3, 5), (3, 3, 3), (4, 77, 77), (5, None, None)]
    again, same = merge.merge_customers(left, moved.drop("customer_id_old"))
    assert again.count() == left.count() and same.where("customer_id <> customer_id_old").isEmpty()
