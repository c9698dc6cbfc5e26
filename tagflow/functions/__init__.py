"""Column expressions shared by the operators and jobs."""

from tagflow.functions.records import all_present, enabled, estab_valid, tag_valid

__all__ = ["all_present", "enabled", "estab_valid", "tag_valid"]
