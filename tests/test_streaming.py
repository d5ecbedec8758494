"""Streams split into several files, in shuffled order, equal the batch jobs."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow.parquet as pq

from peakflow import jobs, streaming

from conftest import tables
from helpers import assert_same_rows


def split_tables(src: str, dst: str, streamed: str, parts: int, seed: int = 3) -> list[str]:
    """Copy the inputs to ``dst``, the streamed table as ``parts`` files of shuffled rows."""
    os.makedirs(dst, exist_ok=True)
    for name in ["points", "point_sets", "point_lines", "point_edits", "cluster_requests"]:
        if name != streamed:
            shutil.copyfile(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    t = pq.read_table(f"{src}/{streamed}.parquet")
    t = t.take(np.random.default_rng(seed).permutation(t.num_rows))
    folder = f"{dst}/{streamed}.parquet"
    os.makedirs(folder)
    files = []
    step = (len(t) + parts - 1) // parts
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), path)
        files.append(path)
    return files


def test_stream_clean_points(spark, scratch):
    base = tables("sf0.001")
    split_tables(base, f"{scratch}/t", "points", 4)
    got = streaming.stream_clean_points(spark, f"{scratch}/t", files_per_batch=1)
    exp = jobs.clean_points(spark, base).drop("n_copies")
    assert_same_rows(got.toPandas(), exp.toPandas())


def test_stream_restart_adds_only_new_input(spark, scratch):
    base = tables("sf0.001")
    files = split_tables(base, f"{scratch}/t", "points", 4)
    held = f"{scratch}/held"
    os.makedirs(held)
    for f in files[2:]:
        shutil.move(f, held)
    work = f"{scratch}/work"
    streaming.stream_set_day_counts(spark, f"{scratch}/t", work=work, files_per_batch=1)
    for f in sorted(os.listdir(held)):
        shutil.move(f"{held}/{f}", f"{scratch}/t/points.parquet/{f}")
    got = streaming.stream_set_day_counts(spark, f"{scratch}/t", work=work, files_per_batch=1)
    exp = streaming.stream_set_day_counts(spark, base)
    assert_same_rows(got.toPandas(), exp.toPandas())


def test_stream_point_lines(spark, scratch):
    base = tables("sf0.001")
    split_tables(base, f"{scratch}/t", "point_lines", 3)
    got = streaming.stream_point_lines(spark, f"{scratch}/t", files_per_batch=1)
    assert_same_rows(got.toPandas(), jobs.ingest_point_lines(spark, base).toPandas())


def test_stream_apply_edits(spark, scratch):
    base = tables("sf0.001")
    split_tables(base, f"{scratch}/t", "point_edits", 3)
    got = streaming.stream_apply_edits(spark, f"{scratch}/t", files_per_batch=1)
    assert_same_rows(got.toPandas(), jobs.apply_point_edits(spark, base).toPandas())


def test_stream_cluster_refresh(spark, scratch):
    base = tables("sf0.001")
    split_tables(base, f"{scratch}/t", "points", 3)
    got = streaming.stream_cluster_refresh(spark, f"{scratch}/t", files_per_batch=1)
    assert_same_rows(got.toPandas(), jobs.cluster_sets(spark, base).toPandas())
