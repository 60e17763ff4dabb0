"""Progress by level on a small hierarchy made up here."""

from __future__ import annotations

from taskpulse.jobs import kpi
from tests.builders import D, task
from tests.conftest import write_extract

ROWS = {
    "tasks_goal": [(1, " Growth ", 2026), (2, "Unused", 2026), (1, " Growth ", 2026)],
    "tasks_ksi": [(10, None, "KSI"), (11, None, "KSI")],
    "tasks_ksi_goals": [(1, 10, 2), (2, 10, 1), (3, 11, 99)],
    "tasks_milestone": [(20, 10, "M"), (21, 11, "M")],
    "tasks_kpi": [(30, 20, None, None, "K"), (31, 21, None, None, "K")],
    "tasks_major_activity": [(40, 30, None, "A"), (41, 31, None, "A"), (42, None, None, "Loose")],
    "tasks_task": [
        task(1, D(2026, 1, 1), D(2026, 2, 1), "completed", actual_end=D(2026, 1, 5), major_activity_id=40),
        task(2, D(2026, 1, 1), D(2026, 2, 1), major_activity_id=40),
        task(3, D(2026, 1, 1), D(2026, 12, 1), None, major_activity_id=40),
        task(4, D(2026, 1, 1), D(2026, 2, 1), major_activity_id=41),
        task(5, D(2026, 1, 1), D(2026, 2, 1), major_activity_id=42),
        task(6, D(2026, 1, 1), D(2026, 2, 1), major_activity_id=-1)],
}


def test_progress_of_each_level(spark, scratch):
    got = kpi.hierarchy_progress(spark, write_extract(spark, scratch, ROWS), D(2026, 7, 1)).collect()
    none, three = (0, 0, 0, None, None), (3, 1, 1, 33.3, 33.3)
    one = (1, 0, 1, 0.0, 100.0)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {
        # A KSI with two goals counts under the smaller one; a goal that doesn't exist, under none.
        ("goal", 1, " Growth "): three, ("goal", 2, "Unused"): none,
        ("ksi", 10, "KSI"): three, ("ksi", 11, "KSI"): one,
        ("milestone", 20, "M"): three, ("milestone", 21, "M"): one,
        ("kpi", 30, "K"): three, ("kpi", 31, "K"): one,
        ("major_activity", 40, "A"): three, ("major_activity", 41, "A"): one,
        ("major_activity", 42, "Loose"): one}
    assert len(got) == 11
