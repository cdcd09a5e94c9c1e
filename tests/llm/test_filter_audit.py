"""The filter audit against filters applied one after another, and against its SQL."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from importlib import resources
from itertools import permutations

import duckdb
import pytest

from tidemark.llm.filter_audit import audit_filters
from tidemark.llm.queries import filter_interactions
from tidemark.llm.storage import Scratch

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def made_up_documents() -> list[tuple]:
    draw = random.Random(3)
    rows = []
    for n in range(120):
        words = [draw.choice(["w", "x"]) + str(draw.randrange(draw.choice([30, 900]))) for _ in range(draw.choice([0, 5, 199, 200, 300]))]
        text = " ".join(words) + draw.choice(["", "", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3])
        rows.append((n, draw.choice([text, rows[n // 2][1] if n else text]), draw.choice(["de", "en", None])))
    return rows + [(None, None, "de"), (None, "", "de"), (3, rows[3][1], "en"), (3, "other \x0b text\xa0here", "en")]


def applied(rows: list[tuple], labels: dict) -> dict:
    """Every order of the filters, applied document by document."""
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    failed = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and least[text] < i,
        }
        failed.append((lang or "", {k for k, v in tests.items() if v}, *labels.get(i, (0, 0))))
    out = defaultdict(lambda: [0] * 7)
    removals = defaultdict(int)
    for order in map("".join, permutations("ABCDE")):
        for part in {f[0] for f in failed}:
            left = [f for f in failed if f[0] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                removals[part, name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(name in f[1] for f in everyone) - len(gone), sum(f[1] == {name} for f in everyone),
                    sum(f[2] for f in gone), sum(f[3] for f in gone), 0,
                ]
    for (part, order, step), values in out.items():
        values[6] = removals[part, order[step - 1]]
    return dict(out)


def test_every_order_matches_filters_applied_in_turn(spark):
    rows = made_up_documents()
    labels = {n: (n % 2, n % 7 == 0) for n in range(0, 120, 3)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS mask", "2 AS part")
    marks = spark.createDataFrame([(k, a, int(b)) for k, (a, b) in labels.items()] + [(3, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    labels[3] = (1, labels[3][1])
    found = audit_filters(docs, marks, Scratch(spark, "audit")).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in found} == applied(rows, labels)
    assert audit_filters(docs.limit(0), marks, Scratch(spark, "audit")).count() == 0


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_audit_equals_its_sql(spark, data):
    folder = f"{os.environ['TEST_DATA_DIR']}/{data}"
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    sql = resources.files("tidemark.llm").joinpath("filter_interactions.sql").read_text()
    assert sorted(map(tuple, filter_interactions(spark, folder).collect())) == sorted(con.execute(sql).fetchall())
