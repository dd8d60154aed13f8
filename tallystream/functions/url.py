"""Query parameters of request targets, decoded as form data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def query_string(url: Column | str) -> Column:
    """Text after the first '?' and before the first '#' ('' if none)."""
    return F.regexp_extract(_col(url), r"^[^?#]*\?([^#]*)", 1)


def raw_param(url: Column | str, name: str) -> Column:
    """Undecoded value of the first ``name`` parameter; '' if it has no '='.

    Names match exactly, case included. Null when the parameter is absent.
    """
    pairs = F.split(query_string(url), "&")
    matching = F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    first = F.get(matching, 0)
    return F.when(
        first.isNotNull(),
        F.when(F.instr(first, "=") > 0, F.regexp_extract(first, r"(?s)^[^=]*=(.*)$", 1)).otherwise(
            F.lit("")
        ),
    )


def form_decode(raw: Column | str) -> Column:
    """'+' as space and '%XX' as bytes read as UTF-8; null when undecodable.

    ``try_url_decode`` gives null for a bad escape but replaces invalid UTF-8
    with U+FFFD, so the decoded text is rejected when it holds more U+FFFD
    than the raw text spelled out, literally or as ``%EF%BF%BD``.
    """
    r = _col(raw)
    decoded = F.try_url_decode(r)
    produced = F.regexp_count(decoded, F.lit(REPLACEMENT_CHAR))
    spelled = F.regexp_count(r, F.lit(REPLACEMENT_CHAR)) + F.regexp_count(
        r, F.lit("(?i)%EF%BF%BD")
    )
    bad_escape = r.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(~bad_escape & (produced <= spelled), decoded)


def param(url: Column | str, name: str) -> Column:
    """Decoded value of the first ``name`` query parameter of ``url``."""
    return form_decode(raw_param(url, name))
