"""Session helpers: the shared folder and shipping the package to executors."""

from __future__ import annotations

import os
import zipfile

from ledgerflow.session import ship_package, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    path = shared_dir(spark)
    assert path and os.path.isdir(path.removeprefix("file:"))


def test_ship_package_zips_importable_modules(spark):
    target = ship_package(spark)
    with zipfile.ZipFile(target) as zf:
        names = set(zf.namelist())
    assert "ledgerflow/__init__.py" in names and "ledgerflow/operators/links.py" in names
    from ledgerflow.operators.links import extract_links

    # A made-up page for the test.
    pages = spark.createDataFrame([("u", 200, '<a href="x">y</a>')], "url string, status int, html string") \
        .selectExpr("url", "current_timestamp() AS fetched_at", "html")
    assert [tuple(r)[2:] for r in extract_links(pages).collect()] == [(0, "x", "y")]


def test_command_line_resolves_jobs():
    import pytest

    from ledgerflow.__main__ import resolve
    from ledgerflow.plans import reports
    from ledgerflow.streaming import jobs

    assert resolve("reports.top_expenses_latest_quarter") is reports.top_expenses_latest_quarter
    assert resolve("streaming.streaming_claims_history") is jobs.streaming_claims_history
    with pytest.raises(SystemExit):
        resolve("reports._tables")
