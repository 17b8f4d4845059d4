"""Text rules of the feed: minutes, mentions, added time, names and file names."""

from pyspark.sql import Column, functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def nonempty(col: Column) -> Column:
    """NULL for an empty string (a regex miss gives '' in Spark)."""
    return F.nullif(col, F.lit(""))


def event_minute_sql(minute: str, clock: str) -> str:
    """SQL for the event's minute, or when missing the clock's base minute ('90+7' gives 90)."""
    return f"coalesce(try_cast({minute} AS INT), try_cast(split_part({clock}, '+', 1) AS INT))"


def in_added_time_sql(clock: str) -> str:
    """SQL: true if the clock shows added time ('45+2'); NULL when the clock is NULL."""
    return f"contains({clock}, '+')"


def event_minute(minute: str, clock: str) -> Column:
    """The event's minute, or when missing the clock's base minute, from two columns."""
    return F.expr(event_minute_sql(minute, clock))


def in_added_time(clock: str) -> Column:
    """Whether a clock column shows added time."""
    return F.expr(in_added_time_sql(clock))


# First non-empty text between a '(' and the next ')': the team a foul line names.
MENTION_PATTERN = r"\(([^)]+)\)"


def paren_mention(content: Column) -> Column:
    """The team named in parentheses in a commentary line, NULL if none."""
    return nonempty(F.regexp_extract(content, MENTION_PATTERN, 1))


def contains_like_pattern(mention: Column) -> Column:
    """A LIKE pattern that matches text containing `mention`.

    `%` and `_` inside the mention keep their wildcard meaning and a backslash
    escapes the next character. Spark's LIKE only accepts an escape before
    `%`, `_` or the escape itself, so an escape before any other character is
    reduced to that character, which is what it means.
    """
    pattern = F.concat(F.lit("%"), mention, F.lit("%"))
    return F.regexp_replace(pattern, r"\\([^%_\\])|(\\[%_\\])", "$1$2")


def name_contains(name: Column, mention: Column) -> Column:
    """Case-insensitive (accents significant) wildcard containment of `mention` in `name`."""
    return F.ilike(name, contains_like_pattern(mention))


# The announced minutes in an added-time line: an integer, white space, then 'minuto' or 'minutos'.
ADDED_MINUTES_PATTERN = r"(\d+)\s+minutos?"


def added_minutes(content: Column) -> Column:
    """Announced added minutes of a fourth-official line, NULL if it states none."""
    return nonempty(F.regexp_extract(content, ADDED_MINUTES_PATTERN, 1)).try_cast("int")


def season_label(code: Column) -> Column:
    """'2025' -> '2025-26': the code, a dash and the next year's last two digits."""
    next_year = (code.try_cast("int") + 1) % 100
    return F.concat(code, F.lit("-"), F.lpad(next_year.cast("string"), 2, "0"))


def safe_file_name(key: Column, max_len: int = 150) -> Column:
    """A file-safe name: runs outside [A-Za-z0-9_-] become '-', edge dashes go, then truncate."""
    dashed = F.regexp_replace(key, r"[^A-Za-z0-9_-]+", "-")
    trimmed = F.regexp_replace(dashed, r"^-+|-+$", "")
    return F.substring(trimmed, 1, max_len)


def normalized_name(name: Column) -> Column:
    """Name for cross-source comparison: trimmed, inner white space collapsed, lower case."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts))
