from __future__ import annotations

from wakeline.sources import position_files
from wakeline.sources.tables import read_table


def batch_lines(spark, base_dir):
    lines = read_table(spark, base_dir, "position_lines")
    rows = sorted(tuple(r) for r in position_files.read_position_lines(lines).collect())
    bad = sorted(tuple(r) for r in position_files.quarantine_position_lines(lines).collect())
    return rows, bad
