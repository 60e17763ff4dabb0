"""Declared schemas of the twelve raw tables of a task-tracking extract.

Ids are 64-bit integers, timestamps are instants (stored in UTC), dates carry no time.
Sources may hold extra columns; readers keep only the declared ones.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in re.split(r",(?![^()]*\))", spec):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "basedata_department": _schema("id bigint, department_name string, created_date timestamp"),
    "tasks_goal": _schema("id bigint, goal_name string, fiscal_year bigint"),
    "tasks_ksi": _schema("id bigint, department_id bigint, ksi_name string"),
    "tasks_ksi_goals": _schema("id bigint, ksi_id bigint, goal_id bigint"),
    "tasks_milestone": _schema("id bigint, ksi_id bigint, milestone_name string"),
    "tasks_kpi": _schema(
        "id bigint, milestone_id bigint, goal_id bigint, weight decimal(10,2), kpi_name string"),
    "tasks_major_activity": _schema(
        "id bigint, kpi_id bigint, department_id bigint, activity_name string"),
    "basedata_position": _schema(
        "id bigint, position_name string, department_id bigint, user_id bigint, "
        "created_date timestamp"),
    "users_user": _schema(
        "id bigint, username string, is_active boolean, current_position_id bigint, "
        "date_joined timestamp"),
    "tasks_task": _schema(
        "id bigint, task_name string, description string, major_activity_id bigint, "
        "position_id bigint, department_id bigint, start_date date, end_date date, "
        "actual_start_date date, actual_end_date date, status string, is_overdue boolean, "
        "weight decimal(10,2), is_planned boolean, "
        "derived_from_cross_department_assignment_id bigint, created_date timestamp, "
        "updated_date timestamp"),
    "tasks_sub_task": _schema(
        "id bigint, task_id bigint, title string, status string, start_date date, "
        "end_date date, created_date timestamp"),
    "tasks_task_history": _schema(
        "history_id bigint, history_date timestamp, history_type string, "
        "history_relation_id bigint, history_user_id bigint, history_change_reason string, "
        "status string, end_date date"),
}

# All twelve tables, in the order the hierarchy and organisation are described.
ALL_TABLES = list(SCHEMAS)

# The ten main tables that are profiled (the bridge and the change history are not).
MAIN_TABLES = [
    "tasks_task", "tasks_sub_task", "tasks_goal", "tasks_ksi", "tasks_milestone", "tasks_kpi",
    "tasks_major_activity", "basedata_department", "basedata_position", "users_user",
]

# Dimension tables whose repeated rows are checked for being exact clones.
CLONE_CHECK_TABLES = [
    "tasks_goal", "tasks_kpi", "tasks_major_activity", "basedata_department",
    "basedata_position",
]

# Task columns in declared order.
TASK_COLUMNS = SCHEMAS["tasks_task"].fieldNames()


def key_column(table: str) -> str:
    """The table's key: its first declared column."""
    return SCHEMAS[table].fieldNames()[0]
