"""Physical plans of the batch jobs: JVM-side operators only, no pair-forming joins, pruned scans."""

import contextlib
import importlib
import io
import re

import pytest

from tests.test_oracles import CASES

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_plan_is_jvm_side_and_pruned(spark, sf_dir, mod, name):
    plan = plan_text(getattr(importlib.import_module(f"eventlens.plans.{mod}"), name)(spark, sf_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


READS = {
    ("behavior", "hot_items"): {"item_id", "behavior", "epoch_s"},
    ("behavior", "hourly_page_views"): {"behavior", "epoch_s"},
    ("behavior", "hourly_unique_visitors"): {"user_id", "behavior", "epoch_s"},
    ("market", "ad_clicks_by_province"): {"province", "epoch_s"},
    ("market", "channel_counts"): {"behavior", "channel", "epoch_ms"},
    ("orders", "order_status"): {"order_id", "event_type", "epoch_s"},
    ("traffic", "url_view_counts"): {"line"},
}


@pytest.mark.parametrize("mod,name", sorted(READS), ids=[n for _, n in sorted(READS)])
def test_scan_reads_only_needed_columns(spark, sf_dir, mod, name):
    plan = plan_text(getattr(importlib.import_module(f"eventlens.plans.{mod}"), name)(spark, sf_dir))
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    assert scans
    for cols in scans:
        assert {re.sub(r"#\d+L?$", "", c.strip()) for c in cols.split(",")} == READS[(mod, name)]


def test_view_filter_reaches_the_scan(spark, sf_dir):
    from eventlens.plans import behavior
    plan = plan_text(behavior.hot_items(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(behavior,pv\)", plan)
