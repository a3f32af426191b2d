"""Proposed repairs and found references, each against a plain version on random small tables."""

from __future__ import annotations

import random
from collections import Counter

from stagecraft.operators.inclusion import inclusion_dependencies
from stagecraft.operators.profile import Dependency
from stagecraft.operators.repair import apply_proposals, proposed_values

RULE = Dependency(("k", "l"), ("a", "b"))


def plain_proposals(rows):
    """(found row, proposal, rows, proposed rows), group by group."""
    groups: dict[tuple, Counter] = {}
    for k, l, a, b in rows:
        groups.setdefault((k, l), Counter())[a, b] += 1
    result = []
    for group, counts in groups.items():
        rank = lambda t: (any(v in (None, "") for v in t), -counts[t], [(v is None, v if v is not None else 0) for v in t])
        best = min(counts, key=rank)
        result += [(*group, *t, n, counts[best], *best) for t, n in counts.items() if t != best]
    return result


def test_repairs_equal_the_plain_version_and_need_no_second_run(spark):
    rng = random.Random(5)
    for size in (0, 1, 40, 300):
        rows = [(rng.choice([1, 2, None]), rng.choice(["x", "", None]), rng.choice(["a", "B", "é", "", None]), rng.choice([1, 2, 10, None])) for _ in range(size)]
        df = spark.createDataFrame(rows, "k int, l string, a string, b int")
        proposals = proposed_values(df, RULE)
        got = proposals.select("k", "l", "a", "b", "rows", "proposed_rows", "to_a", "to_b").collect()
        assert Counter(map(tuple, got)) == Counter(plain_proposals(rows))
        repaired = apply_proposals(df, RULE, proposals)
        assert repaired.columns == df.columns and repaired.count() == size
        assert proposed_values(repaired, RULE).isEmpty()
        moves = {tuple(r[:4]): (r.to_a, r.to_b) for r in got}
        assert Counter(map(tuple, repaired.collect())) == Counter((*r[:2], *moves.get(r, r[2:])) for r in rows)


def plain_references(tables):
    columns = {(t, c): [row[i] for row in rows] for t, (names, rows) in tables.items() for i, c in enumerate(names)}
    found = set()
    for ref, keys in columns.items():
        if None in keys or len(set(keys)) < len(keys):
            continue
        for col, values in columns.items():
            mine = set(values) - {None}
            if col != ref and mine & set(keys):
                found.add((*col, *ref, len(mine & set(keys)), len(mine - set(keys)), len(set(keys) - mine), mine <= set(keys)))
    return found


def test_references_equal_the_plain_version(spark):
    rng = random.Random(7)
    parents = [(i, str(i), f"name {i}", None if i == 3 else 100 + i) for i in range(12)]
    children = [(rng.choice([None, *range(9)]), rng.choice(["1", "2", "01", "", None]), rng.randrange(8, 14)) for _ in range(60)]
    parent, child = ("id", "code", "name", "spare"), ("parent", "code", "other")
    frames = {
        "parents": spark.createDataFrame(parents, "id bigint, code string, name string, spare int").selectExpr("*", "double(id) as amount"),
        "children": spark.createDataFrame(children, "parent int, code string, other smallint"),
        "nothing": spark.createDataFrame([], "id int, code string"),
        "dates": spark.sql("select current_date() as day"),
    }
    got = inclusion_dependencies(frames)
    assert got.count() == len(set(map(tuple, got.collect())))
    assert set(map(tuple, got.collect())) == plain_references({"parents": (parent, parents), "children": (child, children)})
