"""Dependency discovery against an exhaustive Python search on small tables."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_root


def brute_force(rows, cols):
    distinct = {tuple(r) for r in rows}

    def holds(x, a):
        seen = {}
        for r in distinct:
            k = tuple(r[cols.index(c)] for c in x)
            v = r[cols.index(a)]
            if seen.setdefault(k, v) != v:
                return False
        return True

    found = set()
    for size in range(len(cols)):
        for x in itertools.combinations(sorted(cols), size):
            for a in cols:
                if a not in x and holds(x, a) and all(not holds(tuple(y for y in x if y != b), a) for b in x):
                    found.add((x, a))
    return found


def test_staged_customer_dependencies_hold_and_are_minimal(spark):
    import os

    import duckdb

    from stagecraft.plans.profiling import discover_functional_dependencies

    source = os.path.join(data_root(), "sf0.001")
    found = [(tuple(r.determinant), r.dependent) for r in discover_functional_dependencies(spark, source).collect()]
    assert found
    con = duckdb.connect()
    con.execute(f"create view c as select distinct * from read_parquet('{source}/customer_orig.parquet')")
    cache = {}

    def distinct(cols):
        key = tuple(sorted(cols))
        if key not in cache:
            cache[key] = con.execute(f"select count(*) from (select distinct {', '.join(key) or '1'} from c)").fetchone()[0]
        return cache[key]

    def holds(x, a):
        return distinct(x) == distinct((*x, a))

    for x, a in found:
        assert list(x) == sorted(x) and a not in x
        assert holds(x, a), (x, a)
        assert not any(holds(tuple(y for y in x if y != b), a) for b in x), (x, a)


def made_rows(seed, count=90):
    rnd = random.Random(seed)
    rows = [(rnd.randrange(40), rnd.choice([None, "x", "y"]), rnd.randrange(3), rnd.choice([0] * 6 + [*range(9)]), rnd.randrange(12)) for _ in range(count)]
    return rows + [rows[0]] * 12
