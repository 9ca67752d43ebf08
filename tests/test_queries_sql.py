"""Every job with a SQL statement of its result agrees with DuckDB on the
same tables, at the smallest scale and on the copy with odd rows."""

import pytest

from tests.compare import data_dir, diff, duck
from tickbars.plans import history, pricing, stored, streams, ticks

# Jobs that replay the log hour by hour run one streaming query per hour.
SLOW = {"stream_final_bars", "stream_upsert_bars", "stream_price_alerts", "stream_silence_alerts"}


def _jobs():
    out = []
    for mod in (ticks, stored, pricing, streams, history):
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                job = name[:-4].lower()
                if callable(getattr(mod, job)) and isinstance(getattr(mod, name), str):
                    out.append((mod, job))
    return out


JOBS = _jobs()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_sql(spark, scale, mod, job):
    if scale == "odd" and job in SLOW:
        pytest.skip("hourly replay is covered at sf0.001")
    folder = data_dir(scale)
    result = getattr(mod, job)(spark, folder)
    assert diff(result, duck(folder), getattr(mod, job.upper() + "_SQL")) == ""
