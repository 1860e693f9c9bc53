"""Column expressions: all native Spark expressions, so they stay inside codegen."""

from questionnaire_spark.functions.core import (
    canonical_json, date_exact, date_loose_prefix, day_first_date, grouped_decimal, is_blank,
    is_json_object, json_array_framed, leading_date, member_kind, null_safe_equal, plain_decimal,
    python_trim, response_path, strict_integer, unsafe_member_name, utf8_text, variant_number,
    whole_number,
)

__all__ = [
    "canonical_json", "date_exact", "date_loose_prefix", "day_first_date", "grouped_decimal",
    "is_blank", "is_json_object", "json_array_framed", "leading_date", "member_kind",
    "null_safe_equal", "plain_decimal", "python_trim", "response_path", "strict_integer",
    "unsafe_member_name", "utf8_text", "variant_number", "whole_number",
]
