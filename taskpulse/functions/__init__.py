"""Column expressions shared by the reports: dates in UTC, exact rounding, the overdue rule."""

from taskpulse.functions.expressions import (
    COMPLETED, is_active_status, is_completed, overdue_label, ratio_half_up,
    signed_ratio_half_up, utc_date, utc_micros)
