"""Streaming jobs: keep the stored cell_counts, frequency and subjects tables current as inputs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators import merge as mg
from cytolake.plans.common import current, sheets
from cytolake.sources.files import write_table
from cytolake.sources.sheets import COUNT_SHEET_SCHEMA, PANEL_RESULT_SCHEMA, SUBJECT_UPDATE_SCHEMA
from cytolake.streaming import jobs as sj
from cytolake.streaming.parts import merged_rows
from cytolake.streaming.upsert import store_path

DELIVERY_SCHEMA = "exported_at timestamp, sheet_file string, row_hash bigint, tied boolean"
LONG_COUNTS_SCHEMA = f"sample string, population string, cell_count bigint, {DELIVERY_SCHEMA}"
FREQUENCY_SCHEMA = f"sample string, total_count bigint, population string, count bigint, percentage double, {DELIVERY_SCHEMA}"


def sheet_stream_ingest(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream sheets into the stored long cell_counts table, each sample keeping its latest delivery."""
    out = store_path(spark, folder, "sheet_streams/cell_counts")
    stream = sj.file_stream(spark, folder, "count_sheets", COUNT_SHEET_SCHEMA, files_per_batch)
    sj.ingest(spark, stream, out, sj.delivered_counts, sj.reduce_long, store_path(spark, folder, "sheet_streams/_checkpoints/sheets"), reduced=True)
    rows = merged_rows(spark, out, LONG_COUNTS_SCHEMA, sj.reduce_long).where("NOT tied")
    return rows.select(F.col("sample").alias("sample_id"), "population", "cell_count", "exported_at", "sheet_file")


def streaming_frequency_refresh(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream sheets into the stored frequency table, replacing a sample's rows when a correction arrives."""
    out = store_path(spark, folder, "sheet_streams/frequencies")
    stream = sj.file_stream(spark, folder, "count_sheets", COUNT_SHEET_SCHEMA, files_per_batch)
    sj.ingest(spark, stream, out, sj.delivered_frequencies, sj.reduce_long,
              store_path(spark, folder, "sheet_streams/_checkpoints/frequencies"), reduced=True)
    return merged_rows(spark, out, FREQUENCY_SCHEMA, sj.reduce_long).where("NOT tied").drop(*sj.DELIVERY)


def subject_change_stream_merge(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the subject change feed into the stored subjects table and return it."""
    state = store_path(spark, folder, "streams/subject_changes")
    stream = sj.file_stream(spark, folder, "subject_updates", SUBJECT_UPDATE_SCHEMA, files_per_batch)
    sj.ingest(spark, stream, state, mg.change_rows, mg.reduce_changes, store_path(spark, folder, "streams/_checkpoints/subject_changes"))
    changes = merged_rows(spark, state, mg.CHANGE_STATE_SCHEMA, mg.reduce_changes)
    out = store_path(spark, folder, "streams/subjects")
    write_table(mg.subjects_view(mg.sheet_subjects(sheets(spark, folder)), changes), out)
    return spark.read.parquet(out)


def panel_results_stream_merge(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream panel results into the stored cell_counts table and return it."""
    state = store_path(spark, folder, "streams/panel_results")
    stream = sj.file_stream(spark, folder, "panel_results", PANEL_RESULT_SCHEMA, files_per_batch)
    sj.ingest(spark, stream, state, mg.panel_rows, mg.reduce_panel, store_path(spark, folder, "streams/_checkpoints/panels"))
    panel = merged_rows(spark, state, mg.PANEL_STATE_SCHEMA, mg.reduce_panel)
    out = store_path(spark, folder, "streams/merged_cell_counts")
    write_table(mg.cell_counts_view(current(spark, folder), panel), out)
    return spark.read.parquet(out)
