"""Every job that has reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from table_checks import assert_same_rows, data_root, duck
from encore.plans import activity, behaviour, ingest, pipeline, reports, star

MODULES = [star, activity, reports, behaviour, pipeline, ingest]
# Jobs that loop over every delivery day are checked on small built inputs instead.
SLOW = {"append_daily_files"}
# Jobs that write the fact table must fail where a play lacks its account or agent (odd tables).
WRITES_FACT = {"refresh_from_staged", "restart_refresh", "load_and_build_append"}


def pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and name != "FACT_ROWS_SQL":
                job = name[: -len("_SQL")].lower()
                if hasattr(mod, job) and job not in SLOW:
                    out.append((job, getattr(mod, job), getattr(mod, name)))
    return out


SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_root(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,fn,sql", pairs(), ids=[p[0] for p in pairs()])
def test_matches_reference_sql(spark, scale, job, fn, sql):
    root = data_root(scale)
    if scale == "odd" and job in WRITES_FACT:
        with pytest.raises(Exception, match="NULL in required column"):
            fn(spark, root).collect()
        return
    got = fn(spark, root).toPandas()
    want = duck(root).execute(sql).df()
    assert_same_rows(got, want)
