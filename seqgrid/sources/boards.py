"""Board sizes from each game session's command-line arguments.

The game accepts no arguments (46 x 20), or exactly two; with ``-d`` first the
second is read like C's ``sscanf("%dx%d")``: optional whitespace, optional
sign, ASCII digits, a lower-case ``x``, the same again, anything after.  Any
other argument count makes the game print its usage and exit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The game's default board, used when no size is given.
DEFAULT_WIDTH = 46
DEFAULT_HEIGHT = 20

# sscanf's "%dx%d": whitespace (Java's \s is exactly C's isspace set), sign, digits.
SIZE_PATTERN = r"^\s*([+-]?[0-9]+)x\s*([+-]?[0-9]+)"


def session_boards(sessions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``session_id, *keep, accepted, width, height`` from ``game_sessions`` rows."""
    argv = F.col("argv")
    n = F.coalesce(F.size(argv), F.lit(0))
    n = F.when(argv.isNull(), F.lit(0)).otherwise(n)
    size_arg = F.get(argv, 1)
    matched = size_arg.rlike(SIZE_PATTERN)
    w = F.regexp_extract(size_arg, SIZE_PATTERN, 1).try_cast("int")
    h = F.regexp_extract(size_arg, SIZE_PATTERN, 2).try_cast("int")
    sized = (n == 2) & F.get(argv, 0).eqNullSafe("-d")
    parsed_ok = matched & w.isNotNull() & h.isNotNull()
    accepted = (n == 0) | ((n == 2) & ~sized) | (sized & parsed_ok)
    width = F.when(sized, F.when(parsed_ok, w)).when(accepted, F.lit(DEFAULT_WIDTH))
    height = F.when(sized, F.when(parsed_ok, h)).when(accepted, F.lit(DEFAULT_HEIGHT))
    return sessions.select("session_id", *(keep or []), accepted.alias("accepted"),
                           width.cast("int").alias("width"), height.cast("int").alias("height"))
