"""Sources and sinks: trace tables, the trace catalog, the fleet store, ad-hoc
SQL and frame-statistics dumps."""
