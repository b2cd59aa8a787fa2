"""The command line lists analyses and runs one into a folder."""

from __future__ import annotations

import os

from acqlens.__main__ import main


def test_list_names_every_analysis(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("cohort_ltv", "holdout_incrementality", "data_quality_report", "first_order_economics"):
        assert name in out
