"""Query plans built from the operators: frames, slices, system, reports."""
