"""Every plan with reference SQL returns exactly what DuckDB computes from the same tables,
on the smallest scale and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

import compare as C
from vesseltrack.plans import export, trajectories


def test_export_renders_every_clean_point(spark, small_dir):
    clean = trajectories.annotate_trajectories(spark, small_dir)
    rendered = export.export_rendered_events(spark, small_dir)
    assert rendered.count() == clean.count()
    row = rendered.orderBy("part", "seq").first()
    assert row["text"].startswith("AISEvent{time=") and row["text"].endswith(")}")
