"""Small hand-built task rows for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

D = dt.date
UTC = dt.timezone.utc


def ts(y, m, d, hh=0, mm=0, ss=0) -> dt.datetime:
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def task(id, start=None, end=None, status="in_progress", actual_start=None, actual_end=None,
         updated=None, position_id=None, department_id=None, weight=None, is_planned=True,
         is_overdue=False, major_activity_id=None, cross=None, name=None, created=None):
    """A tasks_task row in declared column order."""
    return (id, name or f"Task {id}", None, major_activity_id, position_id, department_id, start,
            end, actual_start, actual_end, status, is_overdue,
            Decimal(str(weight)) if weight is not None else None, is_planned, cross,
            created or ts(2026, 1, 1), updated)


def position(id, user_id=None, department_id=None, name=None):
    return (id, name or f"Position {id}", department_id, user_id, ts(2024, 1, 1))


def user(id, is_active=True, current_position_id=None):
    return (id, f"user{id}", is_active, current_position_id, ts(2024, 1, 1))


def department(id, name):
    return (id, name, ts(2024, 1, 1))


def sub_task(id, task_id, status="completed", start=None, end=None):
    return (id, task_id, f"Sub-task {id}", status, start, end, ts(2026, 1, 1))


def history(history_id, task_id, when, kind="~", status="in_progress"):
    return (history_id, when, kind, task_id, None, None, status, None)
