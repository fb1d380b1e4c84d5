"""Reading catalog files: byte-order marks, separators, blank lines and header binding."""

from __future__ import annotations

import datetime as dt

import pytest

from dimloom.functions.windows import delta_window, full_window
from dimloom.plans.catalogs import CatalogFile, catalog_conform, catalog_load_all


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


@pytest.fixture()
def catalog_dir(tmp_path):
    # Catalog files made up for the test, with the quirks real ones have.
    _write(tmp_path / "ratings.csv", "\ufeffid,valor,created_at\nno data, -1,2022-01-01\nhigh,7,2022-01-01\n"
           "élite,11,2022-01-02\nhigh ,007,2019-12-31\n,5,2022-01-01\n\n")
    _write(tmp_path / "names.csv", "id@valor@created_at\nCatálogo, año  @10@2022-01-01\nOtro@x7@2022-01-01")
    _write(tmp_path / "reordered.csv", "created_at,extra,valor,id\n2022-01-01,zz,3,TRES\n")
    _write(tmp_path / "missing.csv", "id,created_at\nA,2022-01-01\n")
    return str(tmp_path)


def test_conform_one_file(spark, catalog_dir):
    entry = CatalogFile("ratings.csv", ",", 10, "ratings")
    rows = catalog_conform(spark, catalog_dir, entry, full_window(dt.date(2022, 1, 1))).collect()
    got = sorted((r[0] or "", r[1], r[2], r[3], r[4]) for r in rows)
    midnight = dt.datetime(2022, 1, 1)
    assert got == [("", "5", midnight, 10, midnight), ("high", "7", midnight, 10, midnight),
                   ("no data", "-1", midnight, 10, midnight)]


def test_empty_window_gives_empty_typed_result(spark, catalog_dir):
    entry = CatalogFile("ratings.csv", ",", 10, "ratings")
    df = catalog_conform(spark, catalog_dir, entry, delta_window(dt.date(2030, 1, 1)))
    assert df.count() == 0
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "string", "timestamp_ntz", "int", "timestamp_ntz"]


def test_load_all_fails_on_a_missing_file(spark, catalog_dir):
    entries = [CatalogFile("ratings.csv", ",", 10, "a"), CatalogFile("absent.csv", ",", 9, "b")]
    with pytest.raises(Exception):
        catalog_load_all(spark, catalog_dir, entries, full_window(dt.date(2022, 1, 2))).collect()
