"""Layer sinks: overwrite, partitioned round trip, JSON log, CSV export, missing layers."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F
from tapline.schemas import BRONZE_LOG_SCHEMA, LISTING_SCHEMA
from tapline.sources import jsonlog
from tapline.sources import layers as layer_files
from tapline.sources.jsonlog import append_json, read_json_log
from tapline.sources.layers import export_csv, overwrite_partitioned, read_csv, scan_layer
from tests.conftest import bag, tables_dir


def test_all_empty_state_reads_as_string_nulls(spark, scratch):
    df = spark.createDataFrame([(1, "a", "BR", "")], "run_id long, id string, country string, "
                               "state string")
    overwrite_partitioned(df, f"{scratch}/l", ["country", "state"])
    back = scan_layer(spark, f"{scratch}/l",
                      spark.createDataFrame([], "run_id long, id string, country string, "
                                            "state string").schema).df
    assert dict(back.dtypes)["state"] == "string"
    assert back.first().state is None


def test_frequent_partition_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(layer_files, "PARTITIONED_TASK_BYTES", "4k")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    df = spark.range(0, 20_000, 1, 8).select(F.sha1(F.col("id").cast("string")).alias("id"),
                                             F.lit("BR").alias("country"))
    overwrite_partitioned(df, f"{scratch}/l", ["country"])
    assert len(glob.glob(f"{scratch}/l/country=BR/*.parquet")) > 1
    assert spark.read.parquet(f"{scratch}/l").count() == 20_000
    assert spark.conf.get(key, None) == before


def test_json_log_keeps_null_columns_and_appends(spark, scratch):
    ts = datetime(2024, 3, 1, 12, 0, 0, 123456, tzinfo=timezone.utc)
    row = tuple([None] * 16) + (5, ts)
    batch = spark.createDataFrame([row], BRONZE_LOG_SCHEMA).withColumn("name", F.lit("x\ny é"))
    path = f"{scratch}/log"
    append_json(batch, path)
    inferred = read_json_log(spark, path)
    assert inferred.columns == BRONZE_LOG_SCHEMA.fieldNames()
    got = inferred.first()
    assert got.address_3 is None and got.name == "x\ny é" and got.run_id == 5
    assert got.ingest_ts.microsecond == 123456
    append_json(batch, path)
    assert read_json_log(spark, path, BRONZE_LOG_SCHEMA).count() == 2


def test_json_log_files_are_compressed_and_bounded(spark, scratch, monkeypatch):
    monkeypatch.setattr(jsonlog, "ROWS_PER_FILE", 10)
    append_json(spark.range(0, 35, 1, 1).withColumnRenamed("id", "run_id"), f"{scratch}/log")
    assert len(glob.glob(f"{scratch}/log/*.json.gz")) == 4 == len(glob.glob(f"{scratch}/log/part-*"))
    runs = [r.run_id for r in read_json_log(spark, f"{scratch}/log", BRONZE_LOG_SCHEMA).collect()]
    assert sorted(runs) == list(range(35))


def test_json_log_round_trip_on_odd_rows(spark, scratch):
    log = spark.read.parquet(f"{tables_dir('odd')}/bronze_log.parquet")
    append_json(log, f"{scratch}/log")
    assert bag(read_json_log(spark, f"{scratch}/log").collect()) == bag(log.collect())


def test_csv_export_keeps_values(spark, scratch):
    rows = [('a "quoted" name', " lead", "trail ", "", None, "line\nbreak", "x", "y", "z")]
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    path = export_csv(spark, df, scratch, "resumo_prata.csv")
    assert os.path.isfile(path.replace("file:", ""))
    with open(path.replace("file:", ""), encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(LISTING_SCHEMA.fieldNames())
    assert read_csv(spark, path, LISTING_SCHEMA).collect() == df.collect()


def test_empty_json_log_reads_as_typed_empty_frame(spark, scratch):
    os.makedirs(f"{scratch}/log", exist_ok=True)
    empty = read_json_log(spark, f"{scratch}/log")
    assert empty.count() == 0 and empty.columns == BRONZE_LOG_SCHEMA.fieldNames()
