"""The command line lists jobs with their purpose and runs one over a source folder."""

import contextlib
import io
import os

from subscriber_analytics.__main__ import main
from subscriber_analytics.jobs import JOBS
from subscriber_analytics.sources.feeds import FEEDS, csv_scan, read_feed


def run(args):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(args)
    return out.getvalue()


def test_list_shows_every_job_with_a_purpose():
    lines = run(["list"]).strip().splitlines()
    assert len(lines) == len(JOBS)
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_a_job_runs_and_prints_rows(spark, data_root):
    text = run(["churn_summary", os.path.join(data_root, "sf0.001")])
    assert "total_customers" in text and "churn_rate" in text


def test_a_job_prints_its_plan(spark, data_root):
    text = run(["usage_by_network", os.path.join(data_root, "sf0.001"), "--explain"])
    assert "Physical Plan" in text


def test_feeds_may_be_csv_files(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for feed in FEEDS:
        read_feed(spark, source, feed).write.csv(
            str(tmp_path / f"{feed.name}.csv"), header=True, escape='"', emptyValue='""',
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    for job in ("churn_summary", "full_refresh"):
        assert run([job, str(tmp_path), "--format", "csv"]) == run([job, source])


def test_csv_tells_empty_text_from_no_value(spark, tmp_path):
    (tmp_path / "texts.csv").write_text('id,text\n1,""\n2,\n3,"a ""b""\n c\\"\n4, d \n')
    rows = csv_scan(spark, str(tmp_path / "texts.csv")).orderBy("id").collect()
    assert [r.text for r in rows] == ["", None, 'a "b"\n c\\', " d "]
