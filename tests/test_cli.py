"""The command line lists every job of the catalogue."""

from __future__ import annotations

from daybook.__main__ import catalogue, main


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == sorted(catalogue())
    assert {"feed_kpis", "report_backfill", "daily_report_entry", "message_pairs_daily"} <= set(printed)
    assert "report_table_dir" not in printed
