"""Versioned table replacement, the shared work folder and the command line."""

from __future__ import annotations

import os

from sellthrough import __main__ as cli
from sellthrough.session import work_dir
from sellthrough.sources import store
from tests.conftest import tables_dir


def test_publish_replaces_the_current_version(spark, scratch_dir):
    table = os.path.join(scratch_dir, "facts")
    assert store.current_path(spark, table) is None
    first = store.publish(spark.range(3), table)
    second = store.publish(spark.range(5), table)
    assert first.endswith("v000001") and second.endswith("v000002")
    assert store.read_current(spark, table).count() == 5


def test_an_unfinished_version_is_never_read(spark, scratch_dir):
    table = os.path.join(scratch_dir, "facts")
    store.publish(spark.range(2), table)
    # A version folder without Spark's commit marker, as a failed job would leave it.
    os.makedirs(os.path.join(table, "v000002"))
    assert store.current_path(spark, table).endswith("v000001")
    assert store.publish(spark.range(7), table).endswith("v000003")
    assert store.read_current(spark, table).count() == 7


def test_work_dir_comes_from_the_session(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_command_line_runs_a_job(spark, scratch_dir, capsys):
    cli.main(["--list"])
    listed = capsys.readouterr().out
    assert "channel_summary" in listed and "merge_facts_into" not in listed
    out = os.path.join(scratch_dir, "kpis")
    cli.main(["kpis", tables_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == 1
