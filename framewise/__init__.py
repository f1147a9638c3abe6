"""framewise: find out why Android apps drop UI frames, across many traces at once.

The library reads exported performance-trace tables (frames, slices, thread
states, CPU counters) for any number of traces and answers the questions a
jank investigation asks: which apps drop frames, what blocked their main and
render threads, which inter-process calls were slow, how garbage collection and
CPU frequency behaved, and how live frame statistics evolve.  Every operator is
a lazy Spark DataFrame plan keyed by ``trace_id``, so the same code runs on one
trace or on a fleet.
"""

from framewise.model import TraceSet, TRACE_TABLES
from framewise.sources.traces import load_traces

__all__ = ["TraceSet", "TRACE_TABLES", "load_traces"]
