"""The command-line report."""

from __future__ import annotations

import json
import os
import uuid

from crashlens.__main__ import main
from tests.conftest import data_dir


def test_cli_writes_report_from_folder_and_config(spark, scratch, capsys):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    assert main(["--tables", data_dir("sf0.001"), "--output", out, "--concurrency", "2"]) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [r["analysis"] for r in rows] == [f"Analysis_{i}" for i in range(1, 11)]
    config = os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}.json")
    names = {"Units": "units", "Primary_Person": "primary_person", "Charges": "charges", "Damages": "damages"}
    with open(config, "w") as fh:
        json.dump({k: {"Path": os.path.join(data_dir("sf0.001"), f"{v}.parquet"), "Format": "parquet"}
                   for k, v in names.items()}, fh)
    assert main(["--config", config, "--output", out + "-config"]) == 0
    again = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert again == rows


def test_cli_exit_code_reports_a_failed_analysis(spark, scratch, capsys):
    from pyspark.sql import functions as F

    root = os.path.join(scratch, f"cli-fail-{uuid.uuid4().hex[:8]}")
    # A made-up charges table whose CHARGE column has the wrong type, so one analysis fails.
    charges = spark.read.parquet(os.path.join(data_dir("sf0.001"), "charges.parquet"))
    charges.withColumn("CHARGE", F.array("CHARGE")).write.parquet(os.path.join(root, "charges.parquet"))
    names = {"Units": "units", "Primary_Person": "primary_person", "Damages": "damages"}
    config = {k: {"Path": os.path.join(data_dir("sf0.001"), f"{v}.parquet"), "Format": "parquet"}
              for k, v in names.items()}
    config["Charges"] = {"Path": os.path.join(root, "charges.parquet"), "Format": "parquet"}
    path = os.path.join(root, "tables.json")
    with open(path, "w") as fh:
        json.dump(config, fh)
    assert main(["--config", path, "--output", os.path.join(root, "out")]) == 1
    rows = {r["analysis"]: r for r in map(json.loads, capsys.readouterr().out.splitlines())}
    assert rows["Analysis_10"]["succeeded"] is False and rows["Analysis_10"]["error"]
    assert all(r["succeeded"] for n, r in rows.items() if n != "Analysis_10")
