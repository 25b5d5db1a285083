"""Column expressions shared by every job (money, dates, ratios, names)."""

from careops.functions.expressions import (
    MONEY,
    SUM_MONEY,
    avg_money,
    count_status,
    full_name,
    month_key,
    parse_date,
    parse_money,
    pct,
    ratio,
    round_ratio,
    sum_if_status,
)

__all__ = [
    "MONEY",
    "SUM_MONEY",
    "avg_money",
    "count_status",
    "full_name",
    "month_key",
    "parse_date",
    "parse_money",
    "pct",
    "ratio",
    "round_ratio",
    "sum_if_status",
]
