"""The bill-of-materials build stays a JVM-only, fully distributed plan."""

from __future__ import annotations

import os

import pytest

from bomforge.plans.bom import BomBuild
from bomforge.sources.archive import Archive

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition",
             "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark, data_dir):
    a = Archive(spark, os.path.join(data_dir, "sf0.001"))
    # Stored stages would hide the steps before them.
    return BomBuild(a.page_dirs, a.detect_files, a.ocr_reads, a.term_map, materialize_cells=False)


@pytest.mark.parametrize("stage", ["cells", "tables", "page_outcomes", "part_rows",
                                   "all_type2_body", "bom_lines", "page_status", "table_status"])
def test_no_python_cartesian_or_single_partition_step(build, stage):
    plan = physical_plan(getattr(build, stage))
    assert [k for k in FORBIDDEN if k in plan] == []


def test_read_filters_reach_the_scan(spark, data_dir):
    reads = Archive(spark, os.path.join(data_dir, "sf0.001")).ocr_reads
    plan = physical_plan(reads.select("cell_path").where("read_at < '2026-05-01'"))
    assert "PushedFilters: [IsNotNull(read_at), LessThan(read_at" in plan
    assert "ReadSchema: struct<cell_path:string,read_at:timestamp>" in plan
