"""Name groups, coverage gaps, snapshots and user reports against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from dimloom.functions.parsing import normalise_code, parse_timestamp
from dimloom.operators.quality import user_validation_reasons
from dimloom.plans import keyed, snapshots, table_jobs
from dimloom.plans.load_coverage import load_coverage_gaps


def one_slip_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def expected_names(values):
    users = Counter(v.strip(" ").lower() for v in values if v is not None and v.strip(" "))
    group = {name: name for name in users}
    for a, b in combinations(users, 2):
        if group[a] != group[b] and one_slip_apart(a, b):
            low, high = sorted((group[a], group[b]), key=str.encode)
            group = {k: low if g == high else g for k, g in group.items()}
    sizes = Counter(group.values())
    return sorted((name, group[name], sizes[group[name]], n) for name, n in users.items())


def test_snapshots_differ_where_a_full_comparison_says_so(spark, scratch):
    rng = random.Random(2)
    old = {str(i): (i, rng.choice([None, "", "a"]), "x") for i in range(300)}
    new = {k: v for k, v in old.items() if int(k) % 50} | {"new": (9, None, "y"), "7": (7, old["7"][2], None), "9": (9, "changed", "x")}
    paths = []
    for name, rows in (("old", old), ("new", new)):
        paths.append(f"{scratch}/{name}")
        snapshots.write_snapshot(spark.createDataFrame([(k, *v) for k, v in rows.items()], "Numero_Identificacion string, user_id long, a string, b string"), paths[-1])
    expected = {}
    for key in old.keys() | new.keys():
        one, other = old.get(key), new.get(key)
        if one != other:
            kind = "added" if one is None else "removed" if other is None else "changed"
            expected[key] = (kind, [c for c, x, y in zip(("user_id", "a", "b"), one, other, strict=True) if x != y] if kind == "changed" else [])
            expected[key][1].sort()
    found = snapshots.snapshot_diff(spark, *paths)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected
    assert snapshots.snapshot_diff(spark, paths[0], paths[0]).count() == 0
    # Buckets without a difference are not among the folders read.
    assert 0 < len({f.split("bucket=")[1].split("/")[0] for f in found.inputFiles() if "bucket=" in f}) < snapshots.BUCKETS


def expected_dependencies(rows, columns):
    found = defaultdict(list)
    for size in range(len(columns) + 1):
        for own in combinations(range(len(columns)), size):
            for i in set(range(len(columns))) - set(own):
                if not any(set(small) <= set(own) for small in found[i]) and len({tuple(r[j] for j in own) for r in rows}) == len({tuple(r[j] for j in (*own, i)) for r in rows}):
                    found[i].append(own)
    return sorted((",".join(sorted(columns[j] for j in own)), columns[i]) for i, sets in found.items() for own in sets)


def test_months_share_documents(spark, data_root):
    tables, held = f"{data_root}/odd", defaultdict(set)
    for r in spark.read.parquet(f"{tables}/app_users.parquet").collect():
        if (document := (r.document or "").strip(" ")).strip("0"):
            held[r.created_at.date().replace(day=1)].add(document)
    expected = {(a, b): len(held[a] & held[b]) for a in held for b in held if a <= b and held[a] & held[b]}
    assert {(r[0], r[1]): r[2] for r in table_jobs.document_overlap_by_month_job(spark, tables).collect()} == expected


def test_subtotals_equal_separate_groupings(spark, data_root):
    tables = f"{data_root}/odd"
    rows = [(r.Fecha_Creacion.year, r.Tipo_Identificacion_Cd, r.Vpc_Desarrollo_Op) for r in table_jobs.user_dimension_job(spark, tables).collect()]
    names, expected = ("signup_year", "document_type", "rating_code"), Counter()
    for size in range(4):
        for own in combinations(range(3), size):
            expected.update((",".join(names[i] for i in own), *(r[i] if i in own else None for i in range(3))) for r in rows)
    assert {tuple(r)[:4]: r.users for r in table_jobs.user_subtotals_job(spark, tables).collect()} == expected


def test_values_ending_in_a_line_break_are_other_text(spark):
    rows = spark.createDataFrame([("2023-01-01\n", "007\n")], "day string, code string")
    assert tuple(rows.select(parse_timestamp("day"), normalise_code("code")).first()) == (None, "007\n")
    user = spark.createDataFrame([(1, 30, "000\n", "a@b.c\n", None, None)], "user_id long, age int, document string, email string, created_at timestamp_ntz, updated_at timestamp_ntz")
    assert "placeholder_document" not in user_validation_reasons(user).first().reasons


def test_first_day_fills_an_empty_dimension(spark, data_root, scratch):
    changes = table_jobs.dimension(spark, f"{data_root}/sf0.001", keep=("user_id",))
    keyed.write_keyed_dimension(changes.limit(0), f"{scratch}/dimension")
    assert keyed.upsert_keyed_dimension(spark, f"{scratch}/dimension", changes.limit(0)) == 0
    assert keyed.upsert_keyed_dimension(spark, f"{scratch}/dimension", changes) > 0
    documents = changes.select("Numero_Identificacion").distinct().count()
    assert keyed.read_keyed_dimension(spark, f"{scratch}/dimension").count() == documents
    assert keyed.upsert_keyed_dimension(spark, f"{scratch}/dimension", changes) > 0
    assert keyed.read_keyed_dimension(spark, f"{scratch}/dimension").count() == documents
