"""Column expressions shared by the operators (all JVM-side built-ins)."""

from convene.functions.expressions import (
    as_date,
    as_timestamp,
    clock_label,
    col,
    default_checkout,
    folded,
    hours_between,
    instant_day,
    is_word,
    is_word_in,
    money_sum,
    null_safe_bool,
    overlaps,
    role_name,
    strip,
    valid_rubric,
    wall_clock_instant,
)
from convene.functions.ranking import global_position, ordered_position, rank_desc, running_total

__all__ = [
    "default_checkout", "as_date", "as_timestamp", "clock_label", "col", "folded", "hours_between", "is_word",
    "is_word_in", "money_sum", "null_safe_bool", "overlaps", "role_name", "strip",
    "valid_rubric", "wall_clock_instant", "instant_day", "global_position", "ordered_position", "rank_desc", "running_total",
]
