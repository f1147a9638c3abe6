"""Rule-based classifiers for slice names, durations and scheduler states.

Rules are ordered and the first match wins.  A rule's patterns are written
``=x`` (exact, case-sensitive), ``x*`` (prefix, ignoring case) or ``*x*``
(substring, ignoring case).  Patterns stay as loose as the reports use them:
``logcat`` counts as garbage collection and ``clock`` as lock contention.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from framewise.functions.text import contains_ci, starts_ci
from framewise.functions.units import NS_PER_MS

DASH = " — "  # space, em dash, space: separates a label from its detail


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pattern_match(col, pattern: str) -> Column:
    """Match one rule pattern: ``=x`` exact, ``*x*`` substring, ``x*``
    prefix (the last two ignoring case)."""
    c = _c(col)
    if pattern.startswith("="):
        return c == F.lit(pattern[1:])
    if pattern.startswith("*") and pattern.endswith("*"):
        return contains_ci(c, pattern[1:-1])
    if pattern.endswith("*"):
        return starts_ci(c, pattern[:-1])
    raise ValueError(f"bad rule pattern {pattern!r}")


def any_pattern(col, patterns) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | pattern_match(col, p)
    return cond


# Main-thread blocker rules: (patterns, category, fixed text).  A rule with
# fixed text replaces the name; the others print category, dash and name.
BLOCKER_RULES = [
    (("=binder transaction",), "BINDER CALL",
     "BINDER CALL — main thread blocked waiting on system_server"),
    (("=postAndWait",), "RENDER WAIT",
     "RENDER WAIT — main thread blocked waiting for RenderThread (buffer full)"),
    (("dispatchInputEvent*",), "INPUT HANDLING", None),
    (("inflation*", "inflate*"), "LAYOUT INFLATE", None),
    (("*GC*", "*concurrent*"), "GARBAGE COLLECTION", None),
    (("measure*", "layout*"), "MEASURE/LAYOUT", None),
    (("draw*",), "DRAWING", None),
    (("*ContentProvider*", "*query*"), "DATABASE/PROVIDER QUERY", None),
    (("*lock*", "*contention*"), "LOCK CONTENTION", None),
    (("Choreographer*",), "CHOREOGRAPHER", None),
    (("*SharedPreferences*",), "DISK I/O (SharedPrefs)", None),
]

# Work nested in a system_server binder reply: (patterns, description).
SERVER_WORK_RULES = [
    (("*createSurface*",), "Creating window surface (WM transition)"),
    (("*setMode*", "*IPower*"), "Power HAL mode change"),
    (("*WindowInfos*",), "Window info update to input/accessibility"),
    (("*relayoutWindow*",), "Window relayout"),
    (("*addWindow*",), "Adding new window"),
    (("*removeWindow*",), "Removing window"),
    (("*Transition*",), "WM Shell transition"),
    (("*startActivity*",), "Starting activity"),
    (("*resolveIntent*", "*resolveActivity*"), "Resolving intent/activity"),
]
UNTRACED_SERVER_WORK = "(untraced CPU work — likely WM lock held or ActivityStarter)"

# Render-thread waits: (patterns, explanation).
RENDER_WAIT_RULES = [
    (("*dequeue*", "*waitForBuffer*"),
     "BUFFER FULL — all buffer slots queued, waiting for SF to consume"),
    (("*GPU*",), "GPU BEHIND — GPU hasn't finished previous frame"),
    (("*flush*",), "GPU COMMAND FLUSH — sending draw commands to GPU"),
    (("*Vulkan*",), "VULKAN SUBMIT — submitting work to GPU"),
    (("*queueBuffer*",), "QUEUE BUFFER — handing buffer to SurfaceFlinger"),
]

# Binder call severity bands: (strictly above this many ns, label).
BINDER_SEVERITY_BANDS = [
    (15 * NS_PER_MS, "*** CRITICAL — likely WM lock or activity start ***"),
    (8 * NS_PER_MS, "** HIGH — may cause visible jank **"),
    (3 * NS_PER_MS, "* MODERATE — contributes to frame drops *"),
]
BINDER_SEVERITY_LOW = "low"

# Scheduler state codes spelled out; other codes pass through unchanged.
THREAD_STATE_WORDS = {
    "R": "Runnable (waiting for CPU)",
    "R+": "Runnable (preempted by higher-prio)",
    "S": "Sleeping (waiting for event/lock)",
    "D": "Uninterruptible Sleep (disk I/O)",
    "T": "Stopped",
}


def classify_blocker(name) -> Column:
    """Kind of main-thread work, e.g. ``LAYOUT INFLATE — inflate``; the name
    itself when no rule matches, NULL for a NULL name."""
    n = _c(name)
    expr = None
    for patterns, category, text in BLOCKER_RULES:
        value = F.lit(text) if text else F.concat(F.lit(category + DASH), n)
        cond = any_pattern(n, patterns)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(n)


def blocker_category(name) -> Column:
    """The blocker rule's category alone; ``OTHER`` when none matches."""
    n = _c(name)
    expr = None
    for patterns, category, _ in BLOCKER_RULES:
        cond = any_pattern(n, patterns)
        expr = (F.when(cond, F.lit(category)) if expr is None
                else expr.when(cond, F.lit(category)))
    return expr.otherwise(F.lit("OTHER"))


def classify_binder_severity(dur) -> Column:
    """Severity band of a binder call duration in ns (strict thresholds)."""
    d = _c(dur)
    expr = None
    for floor, label in BINDER_SEVERITY_BANDS:
        cond = d > F.lit(floor)
        expr = (F.when(cond, F.lit(label)) if expr is None
                else expr.when(cond, F.lit(label)))
    return expr.otherwise(F.lit(BINDER_SEVERITY_LOW))


def classify_server_work(child_name) -> Column:
    """What system_server did inside a reply, from its child's name; the
    name itself when no rule matches; a fixed note when there is no child."""
    n = _c(child_name)
    expr = F.when(n.isNull(), F.lit(UNTRACED_SERVER_WORK))
    for patterns, text in SERVER_WORK_RULES:
        expr = expr.when(any_pattern(n, patterns), F.lit(text))
    return expr.otherwise(n)


def classify_render_wait(name) -> Column:
    """Explanation of a render-thread wait; empty string when none fits."""
    n = _c(name)
    expr = None
    for patterns, text in RENDER_WAIT_RULES:
        cond = any_pattern(n, patterns)
        expr = (F.when(cond, F.lit(text)) if expr is None
                else expr.when(cond, F.lit(text)))
    return expr.otherwise(F.lit(""))


def describe_thread_state(state) -> Column:
    """Scheduler state code in words; unknown codes pass through."""
    s = _c(state)
    expr = None
    for code, words in THREAD_STATE_WORDS.items():
        cond = s == F.lit(code)
        expr = (F.when(cond, F.lit(words)) if expr is None
                else expr.when(cond, F.lit(words)))
    return expr.otherwise(s)
