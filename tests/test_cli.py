"""The command line runs a load over a table folder and reports each dataset."""

from __future__ import annotations

import json

from dimloom import cli


def test_cli_delta_load_reports_every_dataset(spark, data_root, tmp_path, capsys):
    cli.main(["load", "--tables", f"{data_root}/sf0.001", "--output", str(tmp_path), "--mode", "delta",
              "--as-of", "2024-06-16"])
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert len(rows) == 13
    assert (tmp_path / "delta" / "2024-06-15" / "UserLayout" / "_SUCCESS").exists()


def test_cli_resolves_requests(spark, data_root, capsys):
    cli.main(["resolve", "--tables", f"{data_root}/sf0.001"])
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert rows and all(r["status"] in ("ok", "rejected") for r in rows)


def test_cli_reads_catalog_files(spark, data_root, tmp_path, capsys):
    from pyspark.sql import functions as F

    from dimloom.sources.manifest import manifest_entries
    from dimloom.sources.tables import read_table

    tables = f"{data_root}/sf0.001"
    lines = read_table(spark, tables, "catalog_entries")
    catalog_dir = tmp_path / "catalogs"
    for entry in manifest_entries(read_table(spark, tables, "catalog_manifest")):
        (lines.where(F.col("catalog_file") == entry.file_name).select("id", "valor", "created_at")
         .write.option("header", "true").option("sep", entry.separator)
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("emptyValue", "").csv(str(catalog_dir / entry.file_name)))

    def run(*extra):
        cli.main(["load", "--tables", tables, "--output", str(tmp_path / "out"), "--mode", "full",
                  "--as-of", "2024-06-16", *extra])
        out = capsys.readouterr().out.splitlines()
        return sorted(line for line in out if line.startswith("{"))

    assert run("--catalog-dir", str(catalog_dir)) == run()
