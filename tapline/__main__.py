"""Run one job from the command line.

    python -m tapline <job> <tables_dir> [--out DIR] [--show N] [--layers DIR] [--run ID]
    python -m tapline fetch_listings <tables_dir> --url TEMPLATE [--layers DIR] [--run ID]
    spark-submit --py-files tapline.zip tapline/__main__.py <job> <tables_dir> ...

The result is written as Parquet to ``--out`` (a folder that must not exist
yet) or, without it, the first ``--show`` rows are printed.  Jobs that write
layers put them under ``--layers``, by default a new folder; jobs that can
process a single run take its id from ``--run``.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tapline.plans import (
    arrivals, breweries, cleaning, extract, gold, incidents, jobs, layers, listings, live,
    monitoring, operations, quality, reports, upkeep,
)
from tapline.session import build_session
from tapline.streaming import failures
from tapline.streaming import jobs as streams
from tapline.streaming import pages as page_streams

JOBS = {
    fn.__name__: fn for fn in (
        gold.gold_counts, gold.gold_counts_standardized, gold.gold_counts_clean, gold.gold_subtotals,
        cleaning.alias_brazil, cleaning.restrict_brewery_type, cleaning.standardize_listings,
        cleaning.fill_brewery_type, cleaning.extract_state_code, cleaning.fill_country,
        cleaning.alias_united_states, cleaning.clean_silver,
        quality.check_not_empty, quality.check_required_columns, quality.check_id_not_null,
        quality.check_type_domain, quality.check_state_length, quality.quality_report,
        quality.quality_gate, quality.nulls_by_country, quality.invalid_states,
        quality.invalid_type_values, quality.quality_report_per_run,
        quality.quality_gate_per_run, quality.quality_after_standardize,
        reports.layer_row_count, reports.country_value_counts,
        reports.country_value_counts_gold, reports.compare_layers, reports.preview_rows,
        reports.sample_rows,
        layers.silver_overwrite, layers.partitioned_silver_write, layers.layer_scan,
        layers.json_log_append, layers.json_log_scan, layers.sample_csv_export,
        monitoring.rows_processed, monitoring.last_success, monitoring.error_log,
        monitoring.alert_log, monitoring.run_summary, monitoring.runs_without_success,
        monitoring.errors_by_type, monitoring.daily_job_outcomes,
        extract.page_scan, extract.flatten_pages, extract.extract_run_stats,
        extract.placeholder_if_empty, extract.bronze_snapshot_write, extract.conform_records,
        extract.infer_record_fields, extract.quarantine_bad_records,
        extract.snapshot_name_collisions,
        listings.duplicate_listing_ids, listings.distinct_listings_by_country,
        listings.approx_distinct_listings_by_country, listings.latest_listing_per_id,
        jobs.notebook_bronze_to_silver, jobs.daily_extract_standardize, jobs.layer_report,
        jobs.snapshot_backfill, jobs.gated_batch,
        operations.listing_versions, operations.retry_outcomes, operations.page_failure_rates,
        operations.listing_history,
        live.fetch_listings,
        upkeep.brewery_census, upkeep.bronze_log_compaction, upkeep.recover_cut_extracts,
        arrivals.landing_audit, arrivals.late_batch_report, arrivals.late_event_report,
        arrivals.monthly_event_lateness,
        breweries.duplicate_breweries, breweries.nearest_breweries, breweries.restore_missing_ids,
        incidents.job_incidents, incidents.volume_anomalies, incidents.extract_changes,
        incidents.event_success_asof,
        failures.open_failures_stream,
        streams.bronze_log_stream_to_silver, streams.gold_counts_stream,
        streams.run_summary_stream, streams.alert_feed_stream,
        page_streams.page_stream_flatten,
    )
}


# Command-line options that only some jobs take, and the parameter each one sets.
JOB_OPTIONS = {"layers": "out_dir", "run": "run_id", "url": "url"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tapline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--layers", help="folder for the layers the job writes")
    parser.add_argument("--run", type=int, help="process only this run")
    parser.add_argument("--url", help="address of a page, with {page}, {per_page} and {run_id}")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    accepted = inspect.signature(JOBS[args.job]).parameters
    options = {}
    for option, parameter in JOB_OPTIONS.items():
        value = getattr(args, option)
        if value is not None and parameter not in accepted:
            parser.error(f"{args.job} takes no --{option}")
        if value is not None:
            options[parameter] = value
    if "url" in accepted and args.url is None:
        parser.error(f"{args.job} needs --url")
    spark = build_session(f"tapline-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
