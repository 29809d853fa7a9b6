"""Reports share one stored job fact table and stay readable while it is renewed."""

from allocstar.plans import jobs


def test_lazy_reports_outlive_later_ones_and_a_new_build(spark, sf001):
    usage = jobs.usage_by_project_month(spark, sf001)
    dimensions = jobs.jobs_by_dimension(spark, sf001)
    jobs.resource_peak_load(spark, sf001)
    jobs.jobs_timeseries(spark, sf001)
    jobs.job_facts(spark, sf001)
    assert usage.count() > 0
    assert dimensions.count() > 0


def test_reports_parse_no_logs_once_facts_are_stored(spark, sf001):
    jobs.stored_facts(spark, sf001)
    for report in (jobs.top_series, jobs.resolve_job_identities, jobs.jobs_by_dimension, jobs.job_usage_by_period):
        files = report(spark, sf001).inputFiles()
        assert files and not any("log_lines" in f or "json_logs" in f for f in files)
