"""Listing-id operators: approximate counts, latest version merge, samples and previews."""

from __future__ import annotations

from pyspark.sql import functions as F

from tapline.operators import listings, reports
from tapline.plans import listings as listing_jobs
from tapline.plans import reports as report_jobs
from tapline.schemas import LISTING_COLUMNS
from tests.conftest import bag, duck, tables_dir


def test_approx_distinct_within_tolerance(spark):
    for name in ("sf0.01", "odd"):
        folder = tables_dir(name)
        exact = {r.country: r.listings
                 for r in listing_jobs.distinct_listings_by_country(spark, folder).collect()}
        approx = {r.country: r.listings
                  for r in listing_jobs.approx_distinct_listings_by_country(spark, folder).collect()}
        assert approx.keys() == exact.keys()
        for country, n in exact.items():
            if n < 10:
                assert approx[country] == n
            else:
                assert abs(approx[country] - n) <= round(0.1 * n)


def test_approx_does_not_depend_on_partitioning(spark):
    log = spark.read.parquet(f"{tables_dir('odd')}/bronze_log.parquet").select("country", "id")
    a = bag(listings.approx_distinct_ids_by(log).collect())
    b = bag(listings.approx_distinct_ids_by(log.repartition(7, "id")).collect())
    assert a == b


def test_latest_per_id_matches_sql_keys(spark, scratch):
    folder = tables_dir("odd")
    got = bag(r[:1] + r[-2:] for r in
              listing_jobs.latest_listing_per_id(spark, folder, out_dir=scratch).collect())
    expected = bag((r[0], r[-2], r[-1]) for r in
                   duck(folder).execute(listing_jobs.LATEST_LISTING_PER_ID_SQL).fetchall())
    assert got == expected


def test_merge_order_does_not_matter(spark):
    log = spark.read.parquet(f"{tables_dir('odd')}/bronze_log.parquet").select(
        *LISTING_COLUMNS, "run_id", "ingest_ts")
    cut = log.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    old, new = log.where(F.col("run_id") <= cut), log.where(F.col("run_id") > cut)
    forward = listings.merge_latest(listings.merge_latest(None, old), new)
    backward = listings.merge_latest(listings.merge_latest(None, new), old)
    keys = ["id", "run_id", "ingest_ts"]
    assert bag(forward.select(keys).collect()) == bag(backward.select(keys).collect())
    again = listings.merge_latest(forward, old)
    assert bag(again.collect()) == bag(forward.collect())


def test_sample_rows_properties(spark):
    log = spark.read.parquet(f"{tables_dir('odd')}/bronze_log.parquet").select(*LISTING_COLUMNS)
    a = reports.sample_rows(log, 20, seed=1).collect()
    assert len(a) == 20
    assert bag(a) == bag(reports.sample_rows(log.repartition(5), 20, seed=1).collect())
    assert bag(a) != bag(reports.sample_rows(log, 20, seed=2).collect())
    remaining = bag(log.collect())
    for row in bag(a):
        remaining.remove(row)
    few = log.limit(7)
    assert bag(reports.sample_rows(few, 20, seed=3).collect()) == bag(few.collect())


def test_preview_order(spark):
    folder = tables_dir("odd")
    got = report_jobs.preview_rows(spark, folder).collect()
    expected = duck(folder).execute(report_jobs.PREVIEW_ROWS_SQL).fetchall()
    assert [(r.ingest_ts, r.run_id) for r in got] == [
        (e[-1].replace(tzinfo=None), e[-2]) for e in expected]


def test_merge_into_versioned_table(spark, scratch):
    from tapline.plans.listings import LATEST_SCHEMA
    from tapline.sources.layers import current_version, read_current
    log = spark.read.parquet(f"{tables_dir('odd')}/bronze_log.parquet").select(
        *LISTING_COLUMNS, "run_id", "ingest_ts")
    cut = log.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    old, new = log.where(F.col("run_id") <= cut), log.where(F.col("run_id") > cut)
    path = f"{scratch}/current"
    assert read_current(spark, path, LATEST_SCHEMA) is None
    assert listings.merge_into(spark, path, new) == 1
    assert listings.merge_into(spark, path, old) == 2
    merged = read_current(spark, path, LATEST_SCHEMA)
    keys = ["id", "run_id", "ingest_ts"]
    assert bag(merged.select(keys).collect()) == bag(
        listings.latest_per_id(log).select(keys).collect())
    assert listings.merge_into(spark, path, old) == 3
    assert bag(read_current(spark, path, LATEST_SCHEMA).collect()) == bag(merged.collect())
    assert current_version(spark, path) == 3


def test_listing_history_matches_ordered_reading(spark):
    import datetime

    from tapline.plans import operations
    folder = tables_dir("odd")
    values = [c for c in LISTING_COLUMNS if c != "id"]
    rows = duck(folder).execute(
        f"SELECT DISTINCT id, ingest_ts, run_id, {', '.join(values)} FROM bronze_log "
        f"WHERE id IS NOT NULL").fetchall()

    def order(r):
        ts = r[1].astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (ts, r[2], tuple((v is not None, v or "") for v in r[3:]))

    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    expected = []
    for listing_id, versions in by_id.items():
        versions.sort(key=order)
        starts, previous = [], None
        for r in versions:
            if previous is None or tuple(r[3:]) != previous:
                starts.append(r)
            previous = tuple(r[3:])
        for i, r in enumerate(starts):
            valid_to = order(starts[i + 1])[0] if i + 1 < len(starts) else None
            expected.append((listing_id, *r[3:], order(r)[0], valid_to, r[2], valid_to is None))
    assert bag(operations.listing_history(spark, folder).collect()) == bag(expected)
