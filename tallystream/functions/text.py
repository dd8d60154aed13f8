"""Text column expressions for burst lines, votes and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystream.functions.time import epoch_millis_floor


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_as_text(c: Column | str) -> Column:
    """The value, or the word ``null`` where it is missing, as Java prints it."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def element_line(key: Column | str, count: Column | str, time_text: Column | str) -> Column:
    """``Element: {key} Value: {count} Timestamp: {time}``."""
    return F.concat(
        F.lit("Element: "), null_as_text(key),
        F.lit(" Value: "), null_as_text(count),
        F.lit(" Timestamp: "), null_as_text(time_text),
    )


def click_line(key: Column | str, count: Column | str, time_text: Column | str) -> Column:
    """``Id: {key} / NbClicks: {count} / Timestamp: {time}``."""
    return F.concat(
        F.lit("Id: "), null_as_text(key),
        F.lit(" / NbClicks: "), null_as_text(count),
        F.lit(" / Timestamp: "), null_as_text(time_text),
    )


def tag_millis(key: Column | str, ts: Column | str) -> Column:
    """``{key}:{epoch milliseconds}``; null when the time is null."""
    return F.when(
        _col(ts).isNotNull(),
        F.concat(null_as_text(key), F.lit(":"), epoch_millis_floor(ts).cast("string")),
    )


def is_vote(message: Column | str, keyword: str) -> Column:
    """A non-null message whose lower-cased text holds the lower-cased keyword.

    ``lower`` applies the full Unicode mapping, so a dotted capital I becomes
    two code points and such a message is not a vote.
    """
    m = _col(message)
    return m.isNotNull() & F.lower(m).contains(F.lit(keyword.lower()))


def normalize_choice(message: Column | str, keyword: str) -> Column:
    """Lower-cased message with every keyword, then every U+0020, removed."""
    without_keyword = F.replace(F.lower(_col(message)), F.lit(keyword.lower()), F.lit(""))
    return F.replace(without_keyword, F.lit(" "), F.lit(""))


# A token is a maximal run of Unicode letters and apostrophes (U+0027).
WORD_TOKEN = r"[\p{L}']+"


def word_tokens(text: Column | str) -> Column:
    """Array of the lower-cased tokens of ``text``."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_TOKEN), F.lit(0))


def json_string_literal(text: Column | str) -> Column:
    """``text`` as a quoted JSON string, escapes included."""
    quoted = F.to_json(F.array(_col(text)))
    return quoted.substr(F.lit(2), F.length(quoted) - 2)
