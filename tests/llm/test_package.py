"""Test that corpus operators are isolated from the rest of the library and have scalable query plans."""

import re
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle

import cardgauge
from cardgauge.llm.arrays import run_starts
from cardgauge.llm.mixing import mix_sources, compute_source_targets
from cardgauge.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from cardgauge.llm.toxicity import Jury
from tests.llm.corpus import documents
from tests.test_scale import as_on_a_cluster, executed_plan

pytestmark = pytest.mark.usefixtures(as_on_a_cluster.__name__)


def test_other_modules_do_not_import_llm_package():
    root = Path(cardgauge.__file__).parent
    other_modules = [
        path for path in root.rglob("*.py") if root / "llm" not in path.parents
    ]
    assert other_modules and not [
        path
        for path in other_modules
        if re.search(r"\bllm\b", path.read_text(encoding="utf-8"))
    ]


def test_executor_code_unpickles_without_library_installed():
    script = "import pickle, sys; sys.modules['cardgauge'] = None; pickle.load(sys.stdin.buffer)[0]([])"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps((run_starts, Jury)),
        check=True,
    )


def test_tile_pairing_uses_equi_join(spark):
    plan = executed_plan(
        find_near_duplicate_edges(
            spark.range(3000).selectExpr("xxhash64(id) AS node"), 2, 64, 2
        )
    )
    assert "Join" in plan and not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_drop_near_duplicates_shuffles_text_once(spark, tmp_path):
    documents(spark, [(1, "a"), (2, "a")]).write.parquet(str(tmp_path / "docs"))
    plan = executed_plan(
        drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    )
    assert plan.partition("FileScan parquet [doc_id")[0].count("Exchange") == 1


def test_mix_sources_uses_skew_join_for_skewed_source(spark):
    range_df = spark.range(90_000, numPartitions=8)
    docs = range_df.selectExpr(
        "id AS doc_id",
        "md5(string(id)) AS text",
        "string(if(id % 3 = 0, 0, id % 5000)) AS source",
    )
    assert "skew=true" in executed_plan(
        mix_sources(docs, compute_source_targets(docs, (1, 2, 3)))
    )
