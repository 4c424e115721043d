"""Physical plans keep the work in the JVM, push filters into scans and never funnel user rows into one task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signup_analytics.operators.cleaning import clean_signups
from signup_analytics.plans import contract, landing, reports, values

BATCH_QUERIES = {
    "clean_signups": values.clean_signups,
    "valid_email_filter": values.valid_email_filter,
    "epoch_to_date_in_zone": values.epoch_to_date_in_zone,
    "flag_violations": contract.flag_violations,
    "accepted_signups": contract.accepted_signups,
    "append_conflicts": contract.append_conflicts,
    "per_file_load_report": landing.per_file_load_report,
    "late_signup_lines": landing.late_signup_lines,
    "repeat_signup_emails": landing.repeat_signup_emails,
    "users_in_top_domain": reports.users_in_top_domain,
    "recent_signups": reports.recent_signups,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_evaluation_and_no_unpartitioned_window(spark, data_root, name):
    plan = plan_text(BATCH_QUERIES[name](spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan, plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # A partitioned window prints three lists: [functions], [partition keys], [order keys];
            # a window over all rows prints only two.
            assert re.search(r"\], \[[^\[\]]+\], \[[^\[\]]*\]$", line), line


def test_window_check_sees_unpartitioned_windows(spark):
    plan = plan_text(spark.range(5).withColumn("s", F.sum("id").over(Window.orderBy("id"))))
    line = next(x for x in plan.splitlines() if "Window [" in x)
    assert not re.search(r"\], \[[^\[\]]+\], \[[^\[\]]*\]$", line)


def test_filters_and_columns_reach_the_scan(spark, data_root):
    folder = f"{data_root}/sf0.01"
    recent = plan_text(reports.recent_signups(spark, folder, as_of="2024-06-30"))
    assert re.search(r"PushedFilters: \[IsNotNull\(signup_date\), GreaterThanOrEqual\(signup_date,2024-06-23\)\]", recent)
    clean = plan_text(values.clean_signups(spark, folder))
    assert "IsNotNull(email)" in clean
    per_file = plan_text(landing.per_file_load_report(spark, folder))
    assert not re.search(r"[<,]name:string", per_file)


def test_top_k_reports_avoid_a_full_sort(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for df in (reports.signups_per_day(spark, folder), reports.distinct_domains(spark, folder),
               reports.top_domain(spark, folder)):
        plan = plan_text(df)
        assert "TakeOrderedAndProject" in plan and "Sort [" not in plan, plan
