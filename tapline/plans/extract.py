"""Extract jobs: API pages into records, raw snapshot records into listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.jsontext import conformed
from tapline.session import workspace
from tapline.sources import pages as page_ops
from tapline.sources import records as record_ops
from tapline.sources.layers import overwrite_parquet
from tapline.sources.snapshots import land_runs, read_snapshots
from tapline.sources.tables import read_table
from tapline.schemas import LISTING_COLUMNS


def _pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "fetch_pages"), read_table(spark, tables_dir, "runs")


def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per requested page: status, n_records, http_status, error."""
    return page_ops.classify_pages(read_table(spark, tables_dir, "fetch_pages"))


def flatten_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's records from the pages below its stop."""
    return page_ops.flatten_pages(*_pages(spark, tables_dir))


def extract_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract run: pages, stop page and reason, records kept."""
    return page_ops.extract_run_stats(*_pages(spark, tables_dir))


def conformed_page_records(fetch_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Flattened page records conformed to the listing columns, with run, page and pos."""
    records = page_ops.flatten_pages(fetch_pages, runs)
    return record_ops.conform(records, ["run_id", "page", "pos"], objects_only=False)


def placeholder_if_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed records per run, or one placeholder listing for a run without any."""
    fetch_pages, runs = _pages(spark, tables_dir)
    listings = conformed_page_records(fetch_pages, runs)
    return record_ops.placeholder_if_empty(listings, fetch_pages.select("run_id"))


def bronze_snapshot_write(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Land every run's records as JSON Lines, one folder per run and ingest time."""
    fetch_pages, runs = _pages(spark, tables_dir)
    path = f"{out_dir or workspace(spark, 'bronze')}/snapshots"
    land_runs(page_ops.flatten_pages(fetch_pages, runs), fetch_pages, runs, path)
    return read_snapshots(spark, path).select("run_id", "page", "pos", "record")


def conform_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw snapshot records that are JSON objects, fitted to the nine listing columns."""
    return record_ops.conform(read_table(spark, tables_dir, "bronze_snapshots"),
                              ["run_id", "pos"])


def infer_record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level key of the raw records with its counts and value kinds."""
    return record_ops.infer_fields(read_table(spark, tables_dir, "bronze_snapshots"))


QUARANTINE_SCHEMA = ", ".join(["run_id bigint, pos int, record string", *(
    f"{c} string" for c in LISTING_COLUMNS), "reason string"])


def split_quarantine(records: DataFrame, path: str, keep=("run_id", "pos")) -> None:
    """Write quarantined records to ``path``/quarantine and the others, conformed, to ``path``/conformed.

    Quarantined rows keep their text and get a reason, 'unparseable' or
    'missing_id'; the others carry the listing columns for the next step.
    """
    marked = record_ops.with_quarantine_reason(records)
    overwrite_parquet(marked.where(F.col("reason") != record_ops.PASSED).select(*keep, "reason", "record"),
                      f"{path}/quarantine")
    overwrite_parquet(marked.where(F.col("reason") == record_ops.PASSED).select(
        *keep, *conformed(F.col("fields"), LISTING_COLUMNS)), f"{path}/conformed")


def quarantine_bad_records(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Set aside unparseable records and records without an id, with the reason."""
    path = out_dir or workspace(spark, "records")
    split_quarantine(read_table(spark, tables_dir, "bronze_snapshots"), path)
    return spark.read.parquet(f"{path}/quarantine")


def snapshot_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot file names shared by runs started in the same second."""
    return record_ops.name_collisions(read_table(spark, tables_dir, "bronze_snapshots"))


PAGE_SCAN_SQL = """
SELECT DISTINCT run_id, page,
  CASE WHEN n IS NULL THEN 'failed' WHEN n = 0 THEN 'empty' ELSE 'ok' END AS status,
  n AS n_records, http_status, error
FROM (SELECT *, CASE WHEN http_status BETWEEN 200 AND 299 AND error IS NULL
                       AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
                     THEN json_array_length(body)::INT END AS n
      FROM fetch_pages)
"""

_PAGE_STOPS_SQL = """
WITH p AS (SELECT DISTINCT run_id, page, status, n_records FROM ({scan})),
ok AS (SELECT run_id, page FROM p WHERE status = 'ok'),
gaps AS (SELECT o.run_id, min(o.page + 1) AS gap FROM ok o
         LEFT JOIN ok n ON n.run_id = o.run_id AND n.page = o.page + 1
         WHERE n.page IS NULL GROUP BY o.run_id),
s AS (SELECT run_id, count(*)::INT AS pages, min(CASE WHEN status = 'ok' THEN page END) AS min_ok,
        max(page) AS max_page,
        min(CASE WHEN status = 'empty' THEN page END) AS first_empty,
        min(CASE WHEN status = 'failed' THEN page END) AS first_failed
      FROM p GROUP BY run_id),
j AS (SELECT s.*, g.gap, r.page_cap,
        CASE WHEN s.min_ok IS NULL OR s.min_ok > 1 THEN 1 ELSE g.gap END AS first_not_ok
      FROM s LEFT JOIN gaps g USING (run_id) LEFT JOIN runs r USING (run_id)),
stops AS (SELECT run_id, pages,
        (CASE WHEN first_not_ok <= coalesce(page_cap, max_page) THEN first_not_ok
              ELSE least(first_empty, first_failed) END)::INT AS stop_page,
        first_empty
      FROM j)
"""
_STOPS = _PAGE_STOPS_SQL.format(scan=PAGE_SCAN_SQL)

EXTRACT_RUN_STATS_SQL = _STOPS + """
SELECT st.run_id, st.pages, st.stop_page,
  CASE WHEN st.stop_page IS NULL THEN NULL WHEN st.stop_page = st.first_empty THEN 'empty'
       ELSE 'failed' END AS stop_reason,
  coalesce(sum(CASE WHEN p.status = 'ok' AND (st.stop_page IS NULL OR p.page < st.stop_page)
                    THEN p.n_records END), 0)::BIGINT AS records
FROM stops st JOIN p ON p.run_id = st.run_id
GROUP BY st.run_id, st.pages, st.stop_page, st.first_empty
"""

SNAPSHOT_NAME_COLLISIONS_SQL = """
SELECT file_name, count(DISTINCT run_id)::BIGINT AS runs,
  count(DISTINCT (run_id, pos))::BIGINT AS records,
  list_sort(list(DISTINCT run_id)) AS run_ids
FROM bronze_snapshots GROUP BY file_name HAVING count(DISTINCT run_id) >= 2
"""

# Raw records that are JSON objects, with the nine listing fields as text.
OBJECT_RECORDS_SQL = """
SELECT run_id, pos, record,
  json_extract_string(record, '$.id') AS id,
  json_extract_string(record, '$.name') AS name,
  json_extract_string(record, '$.brewery_type') AS brewery_type,
  json_extract_string(record, '$.street') AS street,
  json_extract_string(record, '$.city') AS city,
  json_extract_string(record, '$.state') AS state,
  json_extract_string(record, '$.postal_code') AS postal_code,
  json_extract_string(record, '$.country') AS country,
  json_extract_string(record, '$.website_url') AS website_url
FROM (SELECT * FROM {src}
      WHERE coalesce(CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END, false))
"""

CONFORM_RECORDS_SQL = ("SELECT run_id, pos, id, name, brewery_type, street, city, state, "
                       "postal_code, country, website_url FROM ("
                       + OBJECT_RECORDS_SQL.format(src="bronze_snapshots") + ")")

QUARANTINE_BAD_RECORDS_SQL = """
SELECT run_id, pos,
  CASE WHEN NOT is_obj THEN 'unparseable' ELSE 'missing_id' END AS reason, record
FROM (SELECT run_id, pos, record, is_obj,
        CASE WHEN is_obj THEN json_type(record, '$.id') END AS id_type
      FROM (SELECT *, coalesce(CASE WHEN json_valid(record)
                                    THEN json_type(record) = 'OBJECT' END, false) AS is_obj
            FROM bronze_snapshots))
WHERE NOT is_obj OR id_type IS NULL OR id_type = 'NULL'
"""

# Records of the pages below each run's stop, conformed to the listing columns.
PAGE_LISTINGS_SQL = _STOPS + """,
kept AS (
  SELECT DISTINCT f.run_id, f.page, f.body
  FROM fetch_pages f JOIN stops s USING (run_id) JOIN p USING (run_id, page)
  WHERE p.status = 'ok' AND (s.stop_page IS NULL OR f.page < s.stop_page)),
elements AS (
  SELECT run_id, page, unnest(range(len(arr)))::INT AS pos, unnest(arr) AS rec
  FROM (SELECT run_id, page, CAST(json_extract(body, '$[*]') AS JSON[]) AS arr FROM kept)),
page_listings AS (
  SELECT run_id, page, pos,
    json_extract_string(rec, '$.id') AS id,
    json_extract_string(rec, '$.name') AS name,
    json_extract_string(rec, '$.brewery_type') AS brewery_type,
    json_extract_string(rec, '$.street') AS street,
    json_extract_string(rec, '$.city') AS city,
    json_extract_string(rec, '$.state') AS state,
    json_extract_string(rec, '$.postal_code') AS postal_code,
    json_extract_string(rec, '$.country') AS country,
    json_extract_string(rec, '$.website_url') AS website_url
  FROM elements)
"""

PLACEHOLDER_IF_EMPTY_SQL = PAGE_LISTINGS_SQL + """
SELECT run_id, id, name, brewery_type, street, city, state, postal_code, country, website_url
FROM page_listings
UNION ALL
SELECT run_id, '0000', 'Dummy', 'dummy', NULL, NULL, NULL, NULL, 'Dummyland', NULL
FROM (SELECT DISTINCT run_id FROM fetch_pages)
WHERE run_id NOT IN (SELECT run_id FROM page_listings)
"""
