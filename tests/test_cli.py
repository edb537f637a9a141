"""The command line runs a named report and writes it."""

import os
import tempfile

import pytest

from supplyscope.__main__ import main, reports
from tests.conftest import data_dir


def test_cli_writes_a_report(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "kpis")
    main(["executive_kpis", data_dir("sf0.001"), "--out", out, "--format", "json"])
    rows = spark.read.json(out).collect()
    assert len(rows) == 1 and rows[0].active_suppliers > 0


def test_cli_lists_every_report_and_rejects_unknown_names():
    assert {"supplier_scorecard", "orders_stream_ingest", "supplier_sla_compliance"} <= set(reports())
    assert "forget_runs" not in reports()
    with pytest.raises(SystemExit):
        main(["no_such_report", "/nowhere"])
