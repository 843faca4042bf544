"""Column expressions shared by the operators; all are Spark built-ins."""

from storelens.functions.text import (
    event_type_norm,
    json_id_list,
    json_score_list,
    list_items,
    round_half_up,
    strip_ws,
    whole_number,
)

__all__ = [
    "event_type_norm", "json_id_list", "json_score_list", "list_items",
    "round_half_up", "strip_ws", "whole_number",
    
]
