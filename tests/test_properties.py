"""Properties: order, partitioning and duplicated legs do not change results;
plans carry no Cartesian product or Python evaluation; filters reach the scan."""

from __future__ import annotations
from hypothesis import strategies as st
from wayfare.operators import companions
from wayfare.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_companions_limit_each_task_before_the_shuffle(spark, small):
    plan = _plan(companions.top_companions(jobs.legs_of(spark, small)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


FIELD_TEXT = st.text(alphabet=['a', 'b', ',', '"', ' ', '1', '-', '\r'], max_size=24)


LINE_PART = st.sampled_from(
    ["1", "-2", "12a", " 3", "", '"', '""', ",", "\r", "fr", "UK", "2017-02-30", "2017-03-01", "2017-3-1",
     "9223372036854775807", "9223372036854775808", "1e5", "x"]
)
