"""Personal data: find it, and find the words that give it away.

Addresses, IP numbers, card and phone numbers are the protected entities. Words
near them can reveal them even after masking. How strongly a word reveals an
entity is estimated from the corpus: its pointwise mutual information with the
entity, as a share of the entity's own information. Words at or above
``DISCLOSURE`` are reported, and masked, wherever they stand near that entity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import LETTER_WORD, ascii_lower, let, matches, read_table, row_key, saved

#: Base patterns. Possessive repeats and the check of the character before keep
#: a search linear in the text; ``\G`` allows a match right after the last one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # Only whole runs of 12 to 19 digits; shorter and longer ones hold no card number.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
DISCLOSURE = 0.9
#: Different surroundings that a word and an entity must share.
MIN_SHARED = 3
#: Characters before and after an entity that count as near.
NEAR = 80
MIN_TERM = 4
SPAN = "struct<start: int, rank: int, stop: int, value: string>"
#: Integers gathered in one block, and characters in a piece of text (a power of two's exponent).
_BLOCK, _PIECE = 256, 10
_LAST = (1 << 31) - 1
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _luhn(digits: Column) -> Column:
    """True if the last digit completes the checksum of the others."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def before_each(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers, all those before it joined from 0 on.

    Adding to an array copies it, so the results are gathered in short blocks and
    the time grows with their number, not its square.
    """
    none = F.array().cast("array<int>")

    def collect(start: Column, items: Column) -> Column:
        zero = F.struct(start.cast("int").alias("at"), none.alias("out"))
        step = lambda acc, v: F.struct(join(acc["at"], v).cast("int").alias("at"), F.array_append(acc["out"], acc["at"]).alias("out"))
        return F.aggregate(items, zero, step, lambda acc: acc["out"])

    def blocks(v: Column) -> Column:
        block = lambda first: F.slice(v, first + 1, F.lit(_BLOCK))
        firsts = F.sequence(F.lit(0), F.size(v) - 1, F.lit(_BLOCK))
        totals = F.transform(firsts, lambda first: F.aggregate(block(first), F.lit(0), lambda a, x: join(a, x).cast("int")))
        return let(
            collect(F.lit(0), totals),
            lambda starts: F.flatten(F.transform(firsts, lambda first, b: collect(F.get(starts, b), block(first)))),
        )

    return let(values, lambda v: F.when(F.size(v) == 0, none).otherwise(blocks(v)))


def pieces(text: Column) -> Column:
    """``text`` in pieces of equal length, in which any place is found quickly."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << _PIECE}}}"), F.lit(0))


def cut(parts: Column, start: Column, stop: Column) -> Column:
    """The characters from ``start`` to before ``stop`` of a text in pieces."""
    first, last = F.shiftright(start, _PIECE), F.shiftright(stop, _PIECE)
    inside = lambda place: place.bitwiseAND((1 << _PIECE) - 1)
    head = F.coalesce(F.substr(F.get(parts, first), inside(start) + 1, stop - start), F.lit(""))
    between = F.array_join(F.slice(parts, first + 2, last - first - 1), "")
    tail = F.coalesce(F.substr(F.get(parts, last), F.lit(1), inside(stop)), F.lit(""))
    return F.when(last > first, F.concat(head, between, tail)).otherwise(head)


def spans_of(text: Column, pattern: Column, rank: int) -> Column:
    """All matches as spans, in code points; ``stop`` is exclusive."""

    def build(both: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            start = F.get(both["before"], i) + F.length(F.get(both["gaps"], i))
            stop = start + F.length(value)
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), value.alias("value"))

        return F.transform(both["found"], span)

    def place(found: Column) -> Column:
        def lengths(gaps: Column) -> Column:
            widths = F.transform(found, lambda value, i: F.length(F.get(gaps, i)) + F.length(value))
            before = before_each(widths, lambda a, n: a + n)
            return let(F.struct(found.alias("found"), gaps.alias("gaps"), before.alias("before")), build)

        return F.when(F.size(found) == 0, F.array().cast(f"array<{SPAN}>")).otherwise(let(F.split(text, pattern, -1), lengths))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def base_spans(text: Column) -> Column:
    """Valid spans of the four base kinds, by start and kind."""
    found = [
        F.filter(spans_of(text, F.lit(pattern), rank), lambda s: _valid(kind, s["value"]))
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*found))


def find_entities(docs: DataFrame) -> DataFrame:
    """``row`` (the input row), its ``key`` and base ``spans``, stored so that they are found once."""
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    return saved(rows.withColumn("spans", let(F.coalesce("row.text", F.lit("")), base_spans)), "privacy_entities")


def _near(parts: Column, span: Column) -> Column:
    """Words fully inside the text around a span."""
    start = F.greatest(span["start"] - NEAR, F.lit(0))
    before, after = cut(parts, start, span["start"]), cut(parts, span["stop"], span["stop"] + NEAR)
    before = F.when(start > 0, F.regexp_replace(before, rf"^(?:{LETTER_WORD})", "")).otherwise(before)
    after = F.when(F.length(after) == NEAR, F.regexp_replace(after, rf"(?:{LETTER_WORD})$", "")).otherwise(after)
    return F.concat_ws("\n", before, after)


def _words(near: Column) -> Column:
    """Words of a surrounding that could reveal something."""
    return F.filter(matches(near, LETTER_WORD), lambda w: (F.length(w) >= MIN_TERM) & ~w.rlike("^[0-9]+$"))


def revealing_terms(found: DataFrame) -> DataFrame:
    """``value`` and ``term`` for each word whose disclosure reaches the threshold.

    ``found`` is what ``find_entities`` returns. All shares are shares of
    documents, so copies change none. Only different surroundings are evidence:
    a word and an entity need ``MIN_SHARED`` of them.
    """
    places = let(
        pieces(F.col("row.text")),
        lambda parts: F.transform("spans", lambda s: F.struct(s["value"].alias("value"), ascii_lower(_near(parts, s)).alias("near"))),
    )
    around = saved(found.filter(F.size("spans") > 0).select(places.alias("places")), "privacy_surroundings")

    def documents_with(items: Column, item: str, count: str) -> DataFrame:
        return around.select(F.explode(F.array_distinct(items)).alias(item)).groupBy(item).agg(F.count("*").alias(count))

    # A word holds no space, so the first one ends it.
    joined = F.transform("places", lambda p: F.transform(_words(p["near"]), lambda w: F.concat_ws(" ", w, p["value"])))
    together = documents_with(F.flatten(joined), "pair", "shared").select(
        F.substring_index("pair", " ", 1).alias("term"), F.expr("substring(pair, instr(pair, ' ') + 1)").alias("value"), "shared"
    )
    varied = (
        around.select(F.inline("places"))
        .distinct()
        .select("value", F.explode(F.array_distinct(_words(F.col("near")))).alias("term"))
        .groupBy("value", "term")
        .agg(F.count("*").alias("surroundings"))
        .filter(F.col("surroundings") >= MIN_SHARED)
    )
    pairs = together.join(varied, ["value", "term"])
    places = documents_with(F.col("places.value"), "value", "places")
    beside = documents_with(F.flatten(F.transform("places", lambda p: _words(p["near"]))), "term", "beside")
    total = found.count() + 1

    def discloses(seen: Column) -> Column:
        """Mutual information of word and entity over the entity's information."""
        entity = F.least(F.col("places") / total, F.lit(0.5))
        return 1 - F.log(F.least(F.col("shared") / seen, F.lit(1.0))) / F.log(entity) >= DISCLOSURE

    # The documents with a word beside any entity already bound what it can
    # disclose, so everyday words drop out before the count over all documents.
    likely = pairs.join(beside, "term").join(places, "value").filter(discloses(F.col("beside")))
    likely = saved(likely, "privacy_likely")
    if likely.isEmpty():
        return likely.select("value", "term")
    terms = saved(likely.select("term").distinct(), "privacy_terms")
    seen = (
        found.select(F.explode(F.array_distinct(matches(ascii_lower(F.col("row.text")), LETTER_WORD))).alias("term"))
        .join(terms, "term")
        .groupBy("term")
        .agg(F.count("*").alias("docs"))
    )
    return likely.join(seen, "term").filter(discloses(F.greatest("docs", "beside"))).select("value", "term")


def find_private(found: DataFrame) -> DataFrame:
    """Add the revealing terms near each entity to ``spans``, as kind ``term``."""
    revealing = saved(revealing_terms(found), "privacy_revealing")
    if revealing.isEmpty():
        return found
    held = found.filter(F.size("spans") > 0).select("key", F.explode("spans.value").alias("value")).distinct()
    by_row = saved(
        held.join(revealing, "value").groupBy("key").agg(F.array_sort(F.collect_set("term")).alias("terms")), "privacy_rows"
    )
    pattern = F.concat(F.lit("(?<![^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F])(?:"), F.array_join("terms", "|"),
                       F.lit(")(?![^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F])"))

    def apart(both: Column) -> Column:
        """Base spans, and the terms that are near an entity but not part of one."""
        base = lambda s: s["rank"] < len(PATTERNS)
        # The largest end of the entities before each span, and the least start of those after it.
        passed = before_each(F.transform(both, lambda s: F.when(base(s), s["stop"]).otherwise(0)), F.greatest)
        ahead = before_each(F.transform(F.reverse(both), lambda s: F.when(base(s), _LAST - s["start"]).otherwise(0)), F.greatest)

        def stays(e: Column) -> Column:
            def keep(s: Column, i: Column) -> Column:
                before, after = F.get(e["passed"], i), _LAST - F.get(e["ahead"], F.size(both) - 1 - i)
                near = ((before > 0) & (before > s["start"] - NEAR)) | (after - NEAR < s["stop"])
                return base(s) | (near & (before <= s["start"]) & (after >= s["stop"]))

            return F.filter(both, keep)

        return let(F.struct(passed.alias("passed"), ahead.alias("ahead")), stays)

    terms = spans_of(ascii_lower(F.col("row.text")), pattern, len(PATTERNS))
    merged = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(let(F.array_sort(F.concat("spans", terms)), apart))
    return found.join(by_row, "key", "left").withColumn("spans", merged).drop("terms")


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlaps become one."""
    tags = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    stops = F.transform(spans, lambda s: s["stop"])

    def rebuild(both: Column) -> Column:
        parts = both["parts"]

        def piece(span: Column, i: Column) -> Column:
            # A span that begins inside those before it only lengthens them.
            at = F.get(both["before"], i)
            return F.when(span["start"] >= at, F.concat(cut(parts, at, span["start"]), F.get(tags, span["rank"]))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, piece), ""), cut(parts, F.array_max(stops), F.length(text)))

    both = F.struct(pieces(text).alias("parts"), before_each(stops, F.greatest).alias("before"))
    return F.when(F.size(spans) == 0, text).otherwise(let(both, rebuild))


def mask_private(docs: DataFrame) -> DataFrame:
    """``docs`` with private spans masked in ``text`` and ``n_chars`` counted anew; null texts stay null."""
    marked = find_private(find_entities(docs))
    touched = F.col("row.text").isNotNull() & (F.size("spans") > 0)
    text = F.when(touched, mask(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    masked = marked.select("row", "spans", text.alias("new"))
    changes = {"text": F.col("new"), "n_chars": F.when(F.size("spans") > 0, F.length("new").cast("long")).otherwise(F.col("row.n_chars"))}
    return masked.select(*(changes.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["stop"])), ",")


def run_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing words of every document."""
    found = find_entities(read_table(spark, folder, "documents").select("doc_id", "text"))
    marked = find_private(found)
    base = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))
    counts = [
        F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(PATTERNS)
    ]
    return marked.select("row.doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
