"""Column expressions shared by the operators."""

from rostersync.functions.columns import (
    ancestor_paths,
    differs,
    email_domain,
    flag_on,
    parse_true_false,
)

__all__ = ["ancestor_paths", "differs", "email_domain", "flag_on", "parse_true_false"]
