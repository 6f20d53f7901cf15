"""The command line runs the weekly job and writes both tables."""

import os

from jobpulse import cli, schemas
from jobpulse.sources import warehouse


def test_weekly_from_the_command_line(spark, scratch, capsys):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cli.main(["weekly", "--tables", root, "--warehouse", scratch, "--as-of", "2024-06-03"])
    out = capsys.readouterr().out
    assert "'table_name': 'metrics'" in out and "'table_name': 'skills'" in out
    assert warehouse.read_table(spark, f"{scratch}/metrics", schemas.METRICS).count() > 0
