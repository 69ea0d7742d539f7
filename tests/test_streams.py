"""Streaming merges equal their batch results whatever the batch boundaries and restart points."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from cytolake.plans import merges, streams
from tests.compare import rows_of


def _split(src_folder: str, table: str, dst: str, parts: int, reverse: bool) -> list[str]:
    """Cut a delivered table into ``parts`` files (optionally in reverse arrival order)."""
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    for i, c in enumerate(chunks):
        path = os.path.join(dst, f"{table}_part{i:03d}.parquet")
        pq.write_table(c, path + ".tmp")
        paths.append(path)
    return paths


def _release(paths):
    for p in paths:
        os.rename(p + ".tmp", p)


def _same(a, b, key):
    ra = sorted(rows_of(a.toPandas(), a.columns), key=lambda r: tuple(str(x) for x in r))
    rb = sorted(rows_of(b.toPandas(), a.columns), key=lambda r: tuple(str(x) for x in r))
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and abs(u - v) < 1e-12), (x, y)


@pytest.fixture()
def staged(sf001):
    folder = tempfile.mkdtemp(prefix="cytolake-stream-")
    return folder


def test_change_and_panel_streams_equal_batch(spark, sf001, staged):
    import shutil

    shutil.copy(os.path.join(sf001, "count_sheets.parquet"), os.path.join(staged, "count_sheets.parquet"))
    up = _split(sf001, "subject_updates", staged, 3, reverse=True)
    pr = _split(sf001, "panel_results", staged, 3, reverse=True)
    _release(up[:1] + pr[:1])
    streams.subject_change_stream_merge(spark, staged, files_per_batch=1)
    streams.panel_results_stream_merge(spark, staged, files_per_batch=1)
    _release(up[1:] + pr[1:])
    subjects = streams.subject_change_stream_merge(spark, staged, files_per_batch=1)
    counts = streams.panel_results_stream_merge(spark, staged, files_per_batch=1)
    _same(subjects, merges.subject_change_merge(spark, sf001), ["subject_id"])
    _same(counts, merges.panel_results_merge(spark, sf001), ["sample_id", "population"])


def test_stream_reads_part_files_and_clears_emptied_buckets(spark, sf001, staged):
    table = pq.read_table(os.path.join(sf001, "count_sheets.parquet"))
    row = table.filter(pc.is_valid(table["sample"])).slice(0, 1)
    folder = os.path.join(staged, "count_sheets.parquet")
    os.mkdir(folder)
    pq.write_table(row, os.path.join(folder, "part-0.parquet"))
    assert streams.sheet_stream_ingest(spark, staged).count() == 5
    # The same delivery with another age: the sample is tied and has no current row.
    other = row.set_column(row.schema.get_field_index("age"), row.schema.field("age"), pa.array([99], row.schema.field("age").type))
    pq.write_table(other, os.path.join(folder, "part-1.parquet"))
    assert streams.sheet_stream_ingest(spark, staged).count() == 0


def test_tied_rows_are_stored_once_and_null_places_count(spark, sf001, staged):
    table = pq.read_table(os.path.join(sf001, "count_sheets.parquet"))
    row = table.filter(pc.is_valid(table["sample"])).slice(0, 1)

    def with_counts(b_cell, cd8):  # made-up counts for one delivered row
        out = row
        for name, value in (("b_cell", b_cell), ("cd8_t_cell", cd8)):
            at = out.schema.get_field_index(name)
            out = out.set_column(at, out.schema.field(name), pa.array([value], out.schema.field(name).type))
        return out

    pq.write_table(pa.concat_tables([with_counts(None, 7), with_counts(7, None), with_counts(7, None)]), os.path.join(staged, "count_sheets.parquet"))
    assert streams.streaming_frequency_refresh(spark, staged).count() == 0
    stored = spark.read.option("recursiveFileLookup", True).parquet(streams.store_path(spark, staged, "sheet_streams/frequencies"))
    assert stored.count() == 5
