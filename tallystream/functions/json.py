"""JSON members read by name, with repeated names resolved to the last one.

Objects are parsed into maps, which keep members in document order,
duplicates included; the helpers below pick the last member of a name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_OF_TEXT = "map<string,string>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
OBJECT_OF_VARIANT = "map<string,variant>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(text: Column | str) -> Column:
    """True for exactly one valid JSON value, with nothing after it.

    A second value, made from the text's hash, is put behind the text: only if the
    text is one whole value are there two in the end, the second unchanged.
    """
    mark = F.xxhash64(_col(text)).cast("string")
    values = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT)
    return F.coalesce(F.transform(F.array(values), lambda v: (F.size(v) == 2) & (F.get(v, 1) == mark))[0], F.lit(False))


def parse_object(text: Column | str, values: str = OBJECT_OF_TEXT) -> Column:
    """The JSON object in ``text`` as a map; null if not a valid JSON object.

    With ``map<string,string>`` a string member gives its unescaped text and
    any other member its JSON text.
    """
    return F.when(is_json(text), F.from_json(_col(text), values, {"mode": "PERMISSIVE"}))


def last_entries(obj: Column | str) -> Column:
    """Entries of a parsed object, keeping only the last one of each name."""
    entries = F.map_entries(_col(obj))
    names = F.transform(entries, lambda e: e["key"])

    def is_last(e: Column, i: Column) -> Column:
        # array_position in the reversed names finds the last occurrence.
        return F.size(names) - F.array_position(F.reverse(names), e["key"]) == i

    return F.filter(entries, is_last)


def member(obj: Column | str, name: str, ignore_case: bool = False) -> Column:
    """Value of the last member called ``name`` (optionally in any case)."""
    entries = F.map_entries(_col(obj))
    if ignore_case:
        hits = F.filter(entries, lambda e: F.lower(e["key"]) == F.lit(name.lower()))
    else:
        hits = F.filter(entries, lambda e: e["key"] == F.lit(name))
    return F.try_element_at(hits, F.lit(-1))["value"]


def has_member(obj: Column | str, name: str, ignore_case: bool = False) -> Column:
    entries = F.map_entries(_col(obj))
    if ignore_case:
        return F.exists(entries, lambda e: F.lower(e["key"]) == F.lit(name.lower()))
    return F.exists(entries, lambda e: e["key"] == F.lit(name))


# Optional sign and ASCII digits: the only text read as a whole number.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strict_long(text: Column | str) -> Column:
    """Integer value of signed ASCII digits that fit in 64 bits, else 0."""
    t = _col(text)
    value = F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))
    return F.coalesce(value, F.lit(0).cast("long"))
