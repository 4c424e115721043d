"""Every query with reference SQL gives the same multiset of rows as the SQL on DuckDB."""

from __future__ import annotations

import pytest

from signup_analytics.plans import contract, landing, reports, values
from tests.oracle import assert_same

CASES = {
    "valid_email_filter": (values.valid_email_filter, values.VALID_EMAIL_FILTER_SQL),
    "email_domain": (values.email_domain, values.EMAIL_DOMAIN_SQL),
    "epoch_to_date": (values.epoch_to_date, values.EPOCH_TO_DATE_SQL),
    "epoch_to_date_in_zone": (values.epoch_to_date_in_zone, values.epoch_to_date_in_zone_sql()),
    "lenient_user_id": (values.lenient_user_id, values.LENIENT_USER_ID_SQL),
    "clean_signups": (values.clean_signups, values.CLEAN_SIGNUPS_SQL),
    "signups_per_day": (reports.signups_per_day, reports.SIGNUPS_PER_DAY_SQL),
    "signups_per_day_all": (reports.signups_per_day_all, reports.SIGNUPS_PER_DAY_ALL_SQL),
    "distinct_domains": (reports.distinct_domains, reports.DISTINCT_DOMAINS_SQL),
    "distinct_domains_all": (reports.distinct_domains_all, reports.DISTINCT_DOMAINS_ALL_SQL),
    "recent_signups": (reports.recent_signups, reports.RECENT_SIGNUPS_SQL),
    "recent_signups_strict": (reports.recent_signups_strict, reports.RECENT_SIGNUPS_STRICT_SQL),
    "top_domain": (reports.top_domain, reports.TOP_DOMAIN_SQL),
    "users_in_top_domain": (reports.users_in_top_domain, reports.USERS_IN_TOP_DOMAIN_SQL),
    "users_per_domain": (reports.users_per_domain, reports.USERS_PER_DOMAIN_SQL),
    "daily_signups_by_domain": (reports.daily_signups_by_domain, reports.DAILY_SIGNUPS_BY_DOMAIN_SQL),
    "purged_rows": (reports.purged_rows, reports.PURGED_ROWS_SQL),
    "purge_counts": (reports.purge_counts, reports.PURGE_COUNTS_SQL),
    "post_load_audit": (reports.post_load_audit, reports.POST_LOAD_AUDIT_SQL),
    "not_null_violations": (contract.not_null_violations, contract.NOT_NULL_VIOLATIONS_SQL),
    "length_violations": (contract.length_violations, contract.LENGTH_VIOLATIONS_SQL),
    "duplicate_keys": (contract.duplicate_keys, contract.DUPLICATE_KEYS_SQL),
    "append_conflicts": (contract.append_conflicts, contract.APPEND_CONFLICTS_SQL),
    "latest_day_conflicts": (contract.latest_day_conflicts, contract.LATEST_DAY_CONFLICTS_SQL),
    "flag_violations": (contract.flag_violations, contract.FLAG_VIOLATIONS_SQL),
    "rejection_reasons_summary": (contract.rejection_reasons_summary, contract.REJECTION_REASONS_SUMMARY_SQL),
    "accepted_signups": (contract.accepted_signups, contract.ACCEPTED_SIGNUPS_SQL),
    "per_file_load_report": (landing.per_file_load_report, landing.PER_FILE_LOAD_REPORT_SQL),
    "redelivered_files": (landing.redelivered_files, landing.REDELIVERED_FILES_SQL),
    "late_signup_lines": (landing.late_signup_lines, landing.LATE_SIGNUP_LINES_SQL),
    "future_dated_signups": (landing.future_dated_signups, landing.FUTURE_DATED_SIGNUPS_SQL),
    "arrivals_per_day": (landing.arrivals_per_day, landing.ARRIVALS_PER_DAY_SQL),
    "stale_domains": (reports.stale_domains, reports.STALE_DOMAINS_SQL),
    "repeat_signup_emails": (landing.repeat_signup_emails, landing.REPEAT_SIGNUP_EMAILS_SQL),
    "domain_case_variants": (reports.domain_case_variants, reports.DOMAIN_CASE_VARIANTS_SQL),
    "source_quality_report": (landing.source_quality_report, landing.SOURCE_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder_name, name):
    run, sql = CASES[name]
    folder = f"{data_root}/{folder_name}"
    assert_same(run(spark, folder), folder, sql)
