"""Every batch job against its DuckDB statement over the sf0.01 and odd tables."""

import importlib

import pytest

from tests.oracle import assert_same, duck

MODULES = ["behavior", "traffic", "market", "validation", "logins", "orders", "payments", "overview"]


def _cases():
    out = []
    for mod in MODULES:
        m = importlib.import_module(f"eventlens.plans.{mod}")
        for name in sorted(dir(m)):
            if name.endswith("_SQL") and not name.startswith("_"):
                out.append((mod, name[:-4].lower()))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def cons(sf_dir, odd_dir):
    return {"sf": duck(sf_dir), "odd": duck(odd_dir)}


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_sql(spark, cons, sf_dir, odd_dir, tmp_path, mod, name, which):
    m = importlib.import_module(f"eventlens.plans.{mod}")
    base = sf_dir if which == "sf" else odd_dir
    assert_same(getattr(m, name)(spark, base), cons[which], getattr(m, name.upper() + "_SQL"), str(tmp_path))


def test_salted_equals_plain(spark, sf_dir):
    from eventlens.plans import behavior
    a = behavior.salted_page_views(spark, sf_dir)
    b = behavior.hourly_page_views(spark, sf_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_visitors_within_five_percent(spark, sf_dir):
    from eventlens.plans import behavior
    approx = behavior.unique_visitors_approx(spark, sf_dir)
    exact = behavior.hourly_unique_visitors(spark, sf_dir).withColumnRenamed("visitors", "exact")
    joined = exact.join(approx, "window_end", "full_outer").collect()
    assert joined and all(r["visitors"] is not None and r["exact"] is not None for r in joined)
    assert all(abs(r["visitors"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_bitmap_never_exceeds_exact(spark, sf_dir):
    from eventlens.plans import behavior
    bm = behavior.unique_visitors_bitmap(spark, sf_dir).withColumnRenamed("visitors", "bm")
    ex = behavior.hourly_unique_visitors(spark, sf_dir)
    assert bm.join(ex, "window_end").where("bm > visitors").count() == 0
