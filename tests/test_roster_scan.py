"""Scanning of raw CSV lines, with made-up passengers."""

from __future__ import annotations

import pytest
from tabflow.sources.tables import read_table
from tabflow.plans import table_jobs as jobs

SCHEMA = "id BIGINT, name STRING, fare DOUBLE"


def test_every_data_line_is_a_row_or_quarantined(spark, small_dir):
    found = jobs.scan_roster(spark, small_dir)
    lines = read_table(spark, small_dir, "roster_lines").where("trim('\r' from line) <> ''")
    files = lines.select("file_name").distinct().count()
    assert found.rows.count() + found.quarantine.count() == lines.count() - files
    assert found.quarantine.count() > 0
