"""Row frames for ordered windows. Frames over the same window share a single sort."""

from pyspark.sql import Window, WindowSpec


def earlier(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row. Sums over it are null for the first row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Return a frame spanning the entire window partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
