"""Column expressions shared by the operators: time parts, keys, JSON checks, text tokens."""

from shopflow.functions.json import parse_json_object, whole_number
from shopflow.functions.keys import (dimension_name, fact_topic, operation_code, primary_key,
                                     row_key)
from shopflow.functions.text import highlight, name_tokens, query_tokens
from shopflow.functions.time import day_of, day_of_millis, hour_of_millis, processing_day

__all__ = [
    "parse_json_object", "whole_number", "dimension_name", "fact_topic", "operation_code",
    "primary_key", "row_key", "highlight", "name_tokens", "query_tokens", "day_of",
    "day_of_millis", "hour_of_millis", "processing_day",
]
