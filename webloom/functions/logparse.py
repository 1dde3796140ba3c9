"""Column expressions that read an access-log line.

Layout: ``IP - - [yyyy-MM-dd HH:mm:ss] "METHOD /target HTTP/1.1" status bytes "referrer" "agent" "-"``.

Fields are addressed by position after splitting on double quotes, the way the classic log
reports do it; trailing empty pieces are dropped first (as a JVM ``String.split`` does), and a
missing piece gives NULL instead of an error so malformed lines never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOGGED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _split_dropping_trailing_empties(text: Column, sep_char: str) -> Column:
    """``split`` on one literal character, with trailing empty pieces removed."""
    trimmed = F.regexp_replace(text, "[" + sep_char + "]+\\z", "")
    return F.split(trimmed, "[" + sep_char + "]")


def client_ip(line: Column) -> Column:
    """Text before the first space; the whole line if there is none, '' for an empty line."""
    return F.substring_index(line, " ", 1)


def quoted_pieces(line: Column) -> Column:
    return _split_dropping_trailing_empties(line, '"')


def request(line: Column) -> Column:
    return F.get(quoted_pieces(line), 1)


def referrer(line: Column) -> Column:
    return F.get(quoted_pieces(line), 3)


def agent(line: Column) -> Column:
    return F.get(quoted_pieces(line), 5)


def page_of_request(req: Column) -> Column:
    """Second space-separated word of the request (the target, query string included)."""
    return F.get(_split_dropping_trailing_empties(req, " "), 1)


def logged_at(line: Column) -> Column:
    """Time between the first '[' and the next ']', read as UTC; NULL when absent or unreadable."""
    text = F.regexp_extract(line, r"\[([^\]]*)\]", 1)
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(LOGGED_AT_FORMAT + " Z"))
    return F.when(well_formed, parsed)


def device_of_agent(agent_col: Column) -> Column:
    """'Android' if the agent names Android, else 'iPhone' if it names iPhone, else 'Default'.

    Matching is case-sensitive; an agent that names both counts as Android.
    """
    return (
        F.when(agent_col.isNull(), F.lit(None).cast("string"))
        .when(agent_col.contains("Android"), F.lit("Android"))
        .when(agent_col.contains("iPhone"), F.lit("iPhone"))
        .otherwise(F.lit("Default"))
    )


def with_log_fields(lines, line_col: str = "line"):
    """Add ``ip, logged_at, page, referrer, agent`` (and nothing else) to a frame of log lines.

    The quote split and the request are computed once each as their own columns, so every field
    reads them instead of repeating the split (the optimizer keeps such projections apart rather
    than duplicating an expensive expression).
    """
    line = F.col(line_col)
    step = lines.select("*", quoted_pieces(line).alias("_pieces"))
    step = step.select("*", F.get("_pieces", 1).alias("_request"))
    out = step.select(
        *lines.columns,
        client_ip(line).alias("ip"),
        logged_at(line).alias("logged_at"),
        page_of_request(F.col("_request")).alias("page"),
        F.get("_pieces", 3).alias("referrer"),
        F.get("_pieces", 5).alias("agent"),
    )
    return out
