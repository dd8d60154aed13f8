"""Independent SQL (DuckDB dialect) stating the results of the exact poll jobs."""

# Full Unicode lower-casing maps U+0130 to 'i' plus U+0307; DuckDB's lower()
# maps it to a plain 'i', so this SQL spells that mapping out.
_VOTES = """
lowered AS (
  SELECT date, telnumber, message, lower(replace(message, 'İ', 'i̇')) AS low
  FROM sms_log
),
votes AS (
  SELECT date, telnumber, message, replace(replace(low, 'bdxio', ''), ' ', '') AS choice
  FROM lowered
  WHERE message IS NOT NULL AND contains(low, 'bdxio')
)"""

TALLY_VOTES = f"""
WITH {_VOTES}
SELECT choice AS message, count(*) AS nb FROM votes GROUP BY choice
"""

DECIDE_CONTESTS = f"""
WITH {_VOTES},
tally AS (SELECT choice AS message, count(*) AS nb FROM votes GROUP BY choice),
scored AS (
  SELECT c.contest_id, c.choice1, c.choice2,
         coalesce(t1.nb, 0) AS nb1, coalesce(t2.nb, 0) AS nb2
  FROM contests c
  LEFT JOIN tally t1 ON t1.message = c.choice1
  LEFT JOIN tally t2 ON t2.message = c.choice2
),
decided AS (
  SELECT *, CASE WHEN nb1 > nb2 THEN choice1 ELSE choice2 END AS winner FROM scored
)
SELECT d.contest_id, d.choice1, d.choice2, d.nb1, d.nb2, d.winner, coalesce(r.url, '') AS url
FROM decided d LEFT JOIN routes r ON r.choice = d.winner
"""

HEAVY_VOTERS = f"""
WITH {_VOTES}
SELECT telnumber, count(*) AS votes, count(DISTINCT choice) AS choices,
       min(date) AS first_date, max(date) AS last_date
FROM votes WHERE telnumber IS NOT NULL
GROUP BY telnumber HAVING count(*) >= 10
"""

LATEST_VOTE_TALLY = f"""
WITH {_VOTES},
ranked AS (
  SELECT telnumber, choice,
         row_number() OVER (PARTITION BY telnumber ORDER BY date DESC, choice DESC) AS rn
  FROM votes WHERE telnumber IS NOT NULL AND telnumber <> ''
)
SELECT choice AS message, count(*) AS nb FROM ranked WHERE rn = 1 GROUP BY choice
"""

HOURLY_VOTE_TALLY = f"""
WITH {_VOTES}
SELECT make_timestamp((date - (((date % 3600) + 3600) % 3600)) * 1000000) AS hour_start,
       choice AS message, count(*) AS nb
FROM votes GROUP BY ALL
"""

SURGE_TOP_CHOICES = f"""
WITH {_VOTES}, hourly AS (
  SELECT make_timestamp((date - (((date % 3600) + 3600) % 3600)) * 1000000) AS hour_start,
         choice AS message, count(*) AS nb
  FROM votes GROUP BY ALL)
SELECT hour_start, message, nb, nb / sum(nb) OVER (PARTITION BY hour_start) AS share
FROM hourly
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY nb DESC, encode(message) DESC) = 1
"""

UNKNOWN_CHOICE_VOTES = f"""
WITH {_VOTES}
SELECT choice AS message, count(*) AS nb FROM votes
WHERE choice NOT IN (SELECT choice FROM routes)
GROUP BY choice
"""

SMS_LOG_DUPLICATES = """
SELECT date, telnumber, message, count(*) AS copies
FROM sms_log GROUP BY ALL HAVING count(*) > 1
"""

VOTE_SURGES = f"""
WITH {_VOTES}
SELECT choice AS message,
       make_timestamp((date - (((date % 60) + 60) % 60)) * 1000000) AS minute_start,
       count(*) AS votes
FROM votes GROUP BY ALL HAVING count(*) >= 20
"""

# The exact answer; the job counts distinct numbers exactly by default.
APPROX_DISTINCT_VOTERS = f"""
WITH {_VOTES}
SELECT choice AS message, count(DISTINCT telnumber) AS voters_estimate
FROM votes WHERE telnumber IS NOT NULL GROUP BY choice
"""
