"""Column functions: matching, units and labels, and classifiers."""

from framewise.functions.classify import (blocker_category, classify_binder_severity,
                                          classify_blocker, classify_render_wait,
                                          classify_server_work, describe_thread_state)
from framewise.functions.text import (any_contains_ci, contains_ci, matches_package,
                                      single_line, starts_ci)
from framewise.functions.units import (convert_units, format_quantity, frac_ms_label,
                                       mhz_whole, ms_frac, ms_whole, us_frac, whole_label)

__all__ = [
    "blocker_category", "classify_binder_severity", "classify_blocker",
    "classify_render_wait", "classify_server_work", "describe_thread_state",
    "any_contains_ci", "contains_ci", "matches_package", "single_line", "starts_ci",
    "convert_units", "format_quantity", "frac_ms_label", "mhz_whole", "ms_frac",
    "ms_whole", "us_frac", "whole_label",
]
