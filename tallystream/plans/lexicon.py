"""The scored word list: load fetched pages, filter, sample, merge and use it.

Pages of the list are fetched repeatedly; these jobs parse them into typed
entries, keep the happy words, draw seeded samples for the typing game,
maintain a current list where newer fetches win, audit the crawl (missing
offsets, the chain of next links, score changes), and score the message log
by the happiness of its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.functions.text import word_tokens
from tallystream.functions.time import utc_date_of_seconds
from tallystream.operators.chains import walk
from tallystream.operators.sampling import draw_rows
from tallystream.session import fresh_dir, fresh_table, scalar, work_root
from tallystream.sources import lexicon as pages_source
from tallystream.sources.sinks import append_rows, ensure_table
from tallystream.sources.tables import columns, read_table

ENTRY_COLUMNS = [name for name, _, _ in pages_source.ENTRY_FIELDS]


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon_pages")


def run_load_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Typed entries of every valid page; invalid pages are set aside."""
    pages = _pages(spark, root)
    out = fresh_dir(spark, "load_lexicon")
    append_rows(
        pages_source.invalid_pages(pages),
        fresh_table("invalid_lexicon_pages"),
        columns("page_id bigint, fetched_at timestamp, reason string"),
        f"{out}/invalid_pages",
    )
    return pages_source.entries(pages).select(
        "page_id", "fetched_at", "position", *ENTRY_COLUMNS
    )


def run_lexicon_page_meta(spark: SparkSession, root: str) -> DataFrame:
    """Paging fields and entry count per valid page."""
    return pages_source.page_meta(_pages(spark, root))


def happy(entries: DataFrame, happs_above: float = 5.0, rank_below: int = 1500,
          std_dev_below: float = 2.0) -> DataFrame:
    """Entries scored above, ranked below and deviating below the bounds."""
    return entries.where(
        (F.col("happs") > happs_above)
        & (F.col("rank") < rank_below)
        & (F.col("std_dev") < std_dev_below)
    )


def run_happy_words(spark: SparkSession, root: str) -> DataFrame:
    """Entries scored above 5, ranked below 1500, deviating below 2."""
    return happy(pages_source.entries(_pages(spark, root))).select(
        "page_id", "position", "word", "happs", "std_dev", "rank"
    )


def draw_words(entries: DataFrame, n: int = 1000, seed: int = 99) -> DataFrame:
    """``draw, word``: ``n`` seeded uniform draws from the distinct happy words."""
    eligible = happy(entries).select("word").distinct()
    return draw_rows(eligible, n, "word", seed).select("draw", "word")


def run_draw_words(spark: SparkSession, root: str) -> DataFrame:
    """1000 seeded uniform draws, with replacement, from the distinct happy
    words.
    """
    return draw_words(pages_source.entries(_pages(spark, root)))


WORD_LIST_SCHEMA = columns(
    "word string, text string, happs double, std_dev double, rank bigint, "
    "google_books_rank bigint, lyrics_rank bigint, new_york_times_rank bigint, "
    "twitter_rank bigint, page_id bigint, fetched_at timestamp, position int"
)
WORD_LIST_COLUMNS = [f.name for f in WORD_LIST_SCHEMA if f.name != "position"]


def latest_per_word(entries: DataFrame) -> DataFrame:
    """One entry per word: the latest fetch, then larger page_id, then position."""
    newest = F.max_by(
        F.struct(*[F.col(f.name) for f in WORD_LIST_SCHEMA]),
        F.struct("fetched_at", "page_id", "position"),
    )
    return entries.groupBy("word").agg(newest.alias("_e")).select("_e.*")


def current_word_list(pages: DataFrame) -> DataFrame:
    """The current list from a set of pages, without storing it."""
    return latest_per_word(pages_source.entries(pages)).select(*WORD_LIST_COLUMNS)


def upsert_word_list(entries: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Merge entries into the word-list table; an older fetch never wins.

    The merge of the stored rows and the new entries is checkpointed to the
    shared checkpoint folder before it replaces the table, so the write does
    not read the files it overwrites. Merging the same or older pages again
    leaves the table unchanged.
    """
    spark = entries.sparkSession
    work_root(spark)
    ensure_table(spark, table, WORD_LIST_SCHEMA, location)
    stored = spark.table(table)
    incoming = entries.select(*[F.col(f.name).cast(f.dataType) for f in WORD_LIST_SCHEMA])
    merged = latest_per_word(stored.unionByName(incoming)).checkpoint()
    merged.select(*[f.name for f in WORD_LIST_SCHEMA]).write.insertInto(table, overwrite=True)
    return spark.table(table).select(*WORD_LIST_COLUMNS)


def run_merge_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The word-list table after upserting every page (newest fetch wins)."""
    pages = _pages(spark, root)
    out = fresh_dir(spark, "merge_lexicon")
    append_rows(
        pages_source.invalid_pages(pages),
        fresh_table("invalid_word_list_pages"),
        columns("page_id bigint, fetched_at timestamp, reason string"),
        f"{out}/invalid_pages",
    )
    return upsert_word_list(pages_source.entries(pages), fresh_table("word_list"), f"{out}/word_list")


_OFFSETS = 10_000


def crawl_gaps(meta: DataFrame) -> DataFrame:
    """Offsets 0, L, 2L, … below T with no valid page (L, T: largest limit, total)."""
    bounds = meta.agg(F.max("limit").alias("l"), F.max("total_count").alias("t"))
    expected = bounds.where((F.col("l") > 0) & (F.col("t") > 0)).select(
        F.col("l"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("t") - 1, F.col("l") * _OFFSETS)).alias("from"), "t"
    )
    # In two steps, so that no single row holds every offset.
    last = F.least(F.col("from") + F.col("l") * (_OFFSETS - 1), F.col("t") - 1)
    expected = expected.select(F.explode(F.sequence("from", last, "l")).alias("offset"))
    return expected.join(meta.select("offset"), "offset", "left_anti")


def run_lexicon_crawl_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Offsets with no valid page."""
    return crawl_gaps(pages_source.page_meta(_pages(spark, root)))


def crawl_chain(meta: DataFrame) -> DataFrame:
    """Pages visited following next links from offset 0, in order.

    The page of an offset is its latest valid fetch; the walk stops at an
    empty or unreadable link, an offset without a page, or a repeat.
    """
    chosen = meta.groupBy("offset").agg(
        F.max_by(F.struct("page_id", "objects", "next"), F.struct("fetched_at", "page_id")).alias("p")
    )
    links = chosen.select(
        F.col("offset").alias("node"), pages_source.next_offset("p.next").alias("succ")
    )
    steps = walk(links, 0)
    return steps.join(chosen, steps["node"] == chosen["offset"]).select(
        "step", "offset", F.col("p.page_id").alias("page_id"), F.col("p.objects").alias("words")
    )


def run_lexicon_crawl_chain(spark: SparkSession, root: str) -> DataFrame:
    """Pages visited following next links from offset 0."""
    return crawl_chain(pages_source.page_meta(_pages(spark, root)))


def score_changes(entries: DataFrame) -> DataFrame:
    """Per word fetched more than once: first, last, lowest and highest score."""
    order = F.struct("fetched_at", "page_id", "position")
    return (
        entries.groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.min_by("happs", order).alias("first_happs"),
            F.max_by("happs", order).alias("last_happs"),
            F.min("happs").alias("min_happs"),
            F.max("happs").alias("max_happs"),
        )
        .where(F.col("fetches") >= 2)
        .withColumn("changed", F.col("min_happs") != F.col("max_happs"))
    )


def run_lexicon_score_changes(spark: SparkSession, root: str) -> DataFrame:
    """First, last, lowest and highest score of words fetched more than once."""
    return score_changes(pages_source.entries(_pages(spark, root)))


#: Messages and words that one task joins.
TASK_WORDS = 250_000


def message_scores(log: DataFrame, word_list: DataFrame) -> DataFrame:
    """Per log row with a message: tokens, scored tokens and their mean score.

    Rows are numbered, so that repeated rows stay separate, and stored, so that
    the numbers hold. Only numbers and words are joined. A frequent word is
    looked up once per few thousand rows, so that no task gets all of its rows.
    A longer log is dealt over more tasks, not over larger ones.
    """
    work_root(log.sparkSession)
    rows = log.where(F.col("message").isNotNull()).select(
        "date", "telnumber", "message", F.monotonically_increasing_id().alias("_row"),
        word_tokens("message").alias("_tokens"),
    ).checkpoint()
    tasks = 1 + (rows.agg(F.sum(F.size("_tokens") + 1)).first()[0] or 0) // TASK_WORDS
    words = rows.select("_row", F.shiftright("_row", 12).alias("_part"), F.explode("_tokens").alias("word"))
    # Merged, as Spark takes the words to be as small as the compressed log and would copy them all to every task.
    different = words.select("_part", "word").distinct().hint("merge")
    scores = different.join(word_list.select("word", "happs"), "word")
    dealt = words.repartition(tasks, "_part", "word").hint("merge")
    found = dealt.join(scores.repartition(tasks, "_part", "word"), ["_part", "word"])
    sums = found.repartition(tasks, "_row").groupBy("_row").agg(
        F.count("happs").alias("scored"), F.sum("happs").alias("happs_sum")
    )
    scored = F.coalesce("scored", F.lit(0))
    return rows.repartition(tasks, "_row").join(sums, "_row", "left").select(
        "date", "telnumber", "message", F.size("_tokens").cast("long").alias("tokens"), scored.alias("scored"),
        "happs_sum", F.when(scored > 0, F.col("happs_sum") / scored).alias("happiness"),
    )


def run_message_happiness(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, scored tokens and mean score per logged message."""
    log = read_table(spark, root, "sms_log")
    scored = message_scores(log, current_word_list(_pages(spark, root)))
    return scored.select("date", "telnumber", "message", "tokens", "scored", "happiness")


def daily_happiness(scored_messages: DataFrame) -> DataFrame:
    """Messages, scored tokens and mean token score per UTC day of ``date``."""
    return (
        scored_messages.groupBy(utc_date_of_seconds("date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("scored").alias("scored"),
            F.sum("happs_sum").alias("_sum"),
        )
        .select(
            "day", "messages", "scored",
            F.when(F.col("scored") > 0, F.col("_sum") / F.col("scored")).alias("happiness"),
        )
    )


def run_daily_happiness(spark: SparkSession, root: str) -> DataFrame:
    """Messages, scored tokens and mean score per UTC day."""
    log = read_table(spark, root, "sms_log")
    return daily_happiness(message_scores(log, current_word_list(_pages(spark, root))))


def happiness_shifts(log: DataFrame, word_list: DataFrame) -> DataFrame:
    """How far each word moves each day's happiness from that of the whole log.

    Words are counted per day first; each word then carries its days' counts, and
    is laid out over all days, so that words absent on a day are there too.
    """
    scores = word_list.where(F.col("happs").isNotNull()).select("word", "happs")
    tokens = log.select(utc_date_of_seconds("date").alias("day"), F.explode(word_tokens("message")).alias("word"))
    counts = tokens.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")).join(scores, "word")
    work_root(log.sparkSession)
    counts = counts.checkpoint()  # read three times below
    total = counts.agg(F.struct(F.sum("n").alias("n"), (F.sum(F.col("happs") * F.col("n")) / F.sum("n")).alias("mean")))
    per_day = counts.groupBy("day").agg(F.sum("n").alias("day_n"))
    days = per_day.agg(F.collect_list(F.struct("day", "day_n")))
    words = counts.groupBy("word", "happs").agg(
        F.sum("n").alias("word_n"), F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("on")
    )
    laid_out = words.select("*", scalar(total).alias("log"), scalar(days).alias("days")).select("*", F.inline("days"))
    day_share = F.coalesce(F.try_element_at("on", F.col("day")), F.lit(0)) / F.col("day_n")
    log_share = F.col("word_n") / F.col("log.n")
    return laid_out.select(
        "day", "word", "happs", day_share.alias("day_share"), log_share.alias("log_share"),
        ((F.col("happs") - F.col("log.mean")) * (day_share - log_share)).alias("shift"),
    )


def run_happiness_shift(spark: SparkSession, root: str) -> DataFrame:
    """Each word's part in each day's happiness."""
    return happiness_shifts(read_table(spark, root, "sms_log"), current_word_list(_pages(spark, root)))


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def happs_deciles(word_list: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated deciles of the current list's scores, with the exact count."""
    agg = word_list.agg(
        F.percentile_approx("happs", list(DECILES), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("words"),
    )
    return agg.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("_v").alias("happs_estimate"))
        ),
        "words",
    ).select(F.col("q").cast("double"), F.col("happs_estimate").cast("double"), "words")


def run_approx_happs_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Deciles of the current list's scores."""
    return happs_deciles(current_word_list(_pages(spark, root)))


def word_list_history(entries: DataFrame) -> DataFrame:
    """Every fetch of every word with its score change since the previous fetch.

    Fetches of a word are ordered by (fetched_at, page_id, position); the
    window per word holds one row per fetch of that word, which grows with
    the number of crawls, not with the size of the list.
    """
    order = Window.partitionBy("word").orderBy("fetched_at", "page_id", "position")
    previous = F.lag("happs").over(order)
    return entries.select(
        "word", "page_id", "fetched_at", "position", "happs",
        F.row_number().over(order).cast("long").alias("fetch_no"),
        previous.alias("previous_happs"),
        (F.col("happs") - previous).alias("change"),
    )


def run_word_list_history(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch of every word with the score change since its previous
    fetch.
    """
    return word_list_history(pages_source.entries(_pages(spark, root)))
