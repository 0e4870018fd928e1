"""The command line runs the batch jobs."""

from __future__ import annotations

import os

from shoplens.__main__ import main
from shoplens.sources.tables import table_path


def test_export_and_merge_commands(spark, sf0001, scratch_dir, capsys):
    events = table_path(sf0001, "shop_events")
    assert main(["export", "--events", events, "--out", os.path.join(scratch_dir, "export")]) == 0
    assert "brand_sales" in capsys.readouterr().out
    assert main(["merge-rfm", "--events", events, "--out", os.path.join(scratch_dir, "buyers")]) == 0
    assert "buyer table version 1" in capsys.readouterr().out
    lines = table_path(sf0001, "event_files")
    assert main(["ingest-csv", "--lines", lines, "--out", os.path.join(scratch_dir, "landed")]) == 0
    assert "load " in capsys.readouterr().out
