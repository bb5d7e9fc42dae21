"""Column expressions shared by the operators.  All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from tabflow.functions.columns import (
    hash_rank_key, hex_bucket, is_finite, nan_to_null, nan_to_null_all, null_safe_flag,
    present,
)

__all__ = ["hash_rank_key", "hex_bucket", "is_finite", "nan_to_null", "nan_to_null_all",
           "null_safe_flag", "present"]
