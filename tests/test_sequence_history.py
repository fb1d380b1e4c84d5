"""Global positions are consecutive and ordered; code history matches a plain Python walk."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.operators.history import catalog_history, version_history
from dimloom.operators.sequence import with_position
from dimloom.plans.users import user_dimension_history


def test_positions_are_consecutive_in_sort_order(spark):
    rng = random.Random(7)
    # One hot key holding most rows, and a few small ones.
    rows = [("hot", rng.randint(0, 10_000)) for _ in range(3000)] + [(f"k{i}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        got = with_position(df, ["k", "v"], "test_positions").orderBy("_pos").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r._pos for r in got] == list(range(len(rows)))
    assert [(r.k, r.v) for r in got] == sorted(rows)


def _expected_history(rows):
    per_time = {}
    for group, label, code, at in rows:
        key = (group, label, at)
        is_int = code.lstrip("-").isdigit()
        rank = (is_int, int(code) if is_int else 0, code)
        if key not in per_time or rank > per_time[key][0]:
            per_time[key] = (rank, code)
    out = []
    by_label = {}
    for (group, label, at), (_, code) in per_time.items():
        by_label.setdefault((group, label), []).append((at, code))
    for (group, label), items in by_label.items():
        items.sort()
        starts = [(at, code) for i, (at, code) in enumerate(items) if i == 0 or items[i - 1][1] != code]
        for i, (at, code) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((group, label, code, at, nxt, nxt is None))
    return sorted(out, key=repr)


def test_long_history_of_one_label(spark):
    rng = random.Random(3)
    base = dt.datetime(2021, 1, 1)
    # A made-up catalog: one label recoded on many days, with repeats and ties on time.
    rows = [(21, "Vida asentada", str(rng.choice([2, 2, 4, 4, 7])), base + dt.timedelta(days=rng.randint(0, 400)))
            for _ in range(1500)]
    rows += [(10, "high", "7", base), (10, "high", "x7", base), (10, "low", "3", base + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "Grupo_Caracteristica_Id int, Caracteristica_Desc string, "
                                     "Codigo_Caracteristica_Op string, Fecha_Creacion timestamp_ntz")
    got = sorted((tuple(r) for r in catalog_history(df.repartition(5)).collect()), key=repr)
    assert got == _expected_history(rows)
    assert catalog_history(df).where(F.col("is_current")).count() == 3


def test_short_histories_take_one_shuffle_and_equal_long_ones(spark):
    rng = random.Random(8)
    rows = {(rng.choice("aab"), rng.randrange(300)): (rng.choice([None, "x", "y"]), rng.choice([1, None])) for _ in range(300)}
    df = spark.createDataFrame([(*k, *v) for k, v in rows.items()], "k string, at int, v string, w int")
    short, mixed, spread = (version_history(df, ["k"], "at", ["v", "w"], "test_history", n) for n in (1000, 120, 0))
    assert short._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    expected = sorted(map(repr, short.collect()))
    assert expected == sorted(map(repr, mixed.collect())) == sorted(map(repr, spread.collect()))


def test_history_keeps_the_preferred_row_of_each_time(spark):
    rng = random.Random(5)
    # Null keys and times, ids that repeat, and whole rows that come twice.
    rows = [(rng.choice(["a", "a", "b", "", None]), rng.choice([None, *range(40)]), rng.randrange(4), rng.choice([None, "x", "y"])) for _ in range(300)]
    rows += rows[:50]
    smallest_null = lambda value: (value is not None, value or 0)
    best = {}
    for k, at, uid, v in rows:
        best[k, at] = max(best.get((k, at), (-1, None)), (uid, v), key=lambda r: (r[0], r[1] or ""))
    expected = []
    for key in {k for k, _ in best}:
        times = sorted((at for k, at in best if k == key), key=smallest_null)
        starts = [at for i, at in enumerate(times) if i == 0 or best[key, times[i - 1]][1] != best[key, at][1]]
        expected += [(key, best[key, at][1], at, end, end is None) for at, end in zip(starts, [*starts[1:], None], strict=True)]
    df = spark.createDataFrame(rows, "k string, at int, uid int, v string").repartition(5)
    for long_history in (1000, 100, 0):
        found = version_history(df, ["k"], "at", ["v"], "test_history", long_history, prefer=("uid",))
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_user_history_reads_the_dimension_itself_and_shuffles_it_once(spark, scratch):
    columns = ["user_id long", *(f"{f.name} {f.dataType.simpleString()}" for f in S.USER_DIMENSION_SCHEMA.fields)]
    spark.createDataFrame([(None,) * len(columns)], ", ".join(columns)).write.parquet(f"{scratch}/dimension")
    dimension = spark.read.parquet(f"{scratch}/dimension")
    found = user_dimension_history(dimension)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.inputFiles() == dimension.inputFiles()
