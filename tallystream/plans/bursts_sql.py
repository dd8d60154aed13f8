"""Independent SQL (DuckDB dialect) stating the results of the exact burst jobs.

Each statement reads the raw tables as views of the same names and states
the job's result independently of the Spark plan; tests compare the two.
Windows use floor arithmetic on epoch microseconds so that times before
1970 land in the right window.
"""

_TIMED = """
timed AS (
  SELECT tick_id, key, event_time, arrival_time, epoch_us(event_time) AS us
  FROM ticks WHERE event_time IS NOT NULL
)"""

DETECT_BURSTS = f"""
WITH {_TIMED},
counted AS (
  SELECT key, us - (((us % 250000) + 250000) % 250000) AS s, count(*) AS n
  FROM timed GROUP BY ALL
)
SELECT key AS "Id", n AS "Count",
       strftime(make_timestamp(s + 249000), '%Y-%m-%dT%H:%M:%S.%gZ') AS "TimeStamp"
FROM counted WHERE n >= 2
"""

BURST_CLICK_EXPORT = f"""
SELECT "Id", "Count", "TimeStamp",
       'Id: ' || coalesce("Id", 'null') || ' / NbClicks: ' || "Count" || ' / Timestamp: ' || "TimeStamp" AS line
FROM ({DETECT_BURSTS})
"""

BURST_ELEMENT_LINES = f"""
SELECT 'Element: ' || coalesce("Id", 'null') || ' Value: ' || "Count" || ' Timestamp: ' || "TimeStamp" AS line
FROM ({DETECT_BURSTS})
"""

TICK_TAGS = """
SELECT tick_id,
       CASE WHEN event_time IS NOT NULL THEN
         coalesce(key, 'null') || ':' ||
         CAST((epoch_us(event_time) - (((epoch_us(event_time) % 1000) + 1000) % 1000)) // 1000 AS VARCHAR)
       END AS tag
FROM ticks
"""

WINDOWED_TICK_COUNTS = f"""
WITH {_TIMED},
counted AS (
  SELECT key, us - (((us % 250000) + 250000) % 250000) AS s, count(*) AS n
  FROM timed GROUP BY ALL
)
SELECT key, make_timestamp(s) AS window_start, make_timestamp(s + 250000) AS window_end, n AS ticks
FROM counted
"""

DEDUP_TICKS = """
WITH ranked AS (
  SELECT tick_id, key, event_time,
         min(arrival_time) OVER (PARTITION BY tick_id) AS first_arrival,
         count(*) OVER (PARTITION BY tick_id) AS deliveries,
         row_number() OVER (PARTITION BY tick_id
                            ORDER BY arrival_time, key NULLS FIRST, event_time NULLS FIRST) AS rn
  FROM ticks
)
SELECT tick_id, key, event_time, first_arrival, deliveries FROM ranked WHERE rn = 1
"""

DETECT_BURSTS_DEDUPLICATED = f"""
WITH {_TIMED},
counted AS (
  SELECT key, us - (((us % 250000) + 250000) % 250000) AS s, count(DISTINCT tick_id) AS n
  FROM timed GROUP BY ALL
)
SELECT key AS "Id", n AS "Count",
       strftime(make_timestamp(s + 249000), '%Y-%m-%dT%H:%M:%S.%gZ') AS "TimeStamp"
FROM counted WHERE n >= 2
"""

LATE_TICK_AUDIT = """
WITH per_arrival AS (
  SELECT arrival_time, max(event_time) AS m FROM ticks GROUP BY arrival_time
),
before AS (
  SELECT arrival_time,
         max(m) OVER (ORDER BY arrival_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
  FROM per_arrival
),
joined AS (
  SELECT t.tick_id, t.key, t.event_time, t.arrival_time,
         epoch_us(b.b) - 1000000 AS wm, epoch_us(t.event_time) AS us
  FROM ticks t JOIN before b USING (arrival_time)
)
SELECT tick_id, key, event_time, arrival_time, make_timestamp(wm) AS watermark,
       ((wm - us) - ((((wm - us) % 1000) + 1000) % 1000)) // 1000 AS behind_ms
FROM joined
WHERE event_time IS NOT NULL AND wm IS NOT NULL
  AND us - (((us % 250000) + 250000) % 250000) + 250000 <= wm
"""

SLIDING_BURSTS = f"""
WITH {_TIMED},
starts AS (
  SELECT key, us - (((us % 250000) + 250000) % 250000) - k * 250000 AS s
  FROM timed, range(0, 4) AS r(k)
),
counted AS (SELECT key, s, count(*) AS n FROM starts GROUP BY ALL)
SELECT key, make_timestamp(s) AS window_start, make_timestamp(s + 1000000) AS window_end, n AS ticks
FROM counted WHERE n >= 2
"""

SESSION_BURSTS = f"""
WITH {_TIMED},
flagged AS (
  SELECT key, us,
         CASE WHEN lag(us) OVER (PARTITION BY key ORDER BY us) IS NULL
                OR us - lag(us) OVER (PARTITION BY key ORDER BY us) >= 250000
              THEN 1 ELSE 0 END AS new_run
  FROM timed
),
numbered AS (
  SELECT key, us, sum(new_run) OVER (PARTITION BY key ORDER BY us ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
)
SELECT key, make_timestamp(min(us)) AS first_tick, make_timestamp(max(us)) AS last_tick, count(*) AS ticks
FROM numbered GROUP BY key, run HAVING count(*) >= 2
"""

BURST_EPISODES = f"""
WITH {_TIMED},
bursts AS (
  SELECT key, us - (((us % 250000) + 250000) % 250000) AS s, count(*) AS n
  FROM timed GROUP BY ALL HAVING count(*) >= 2
),
flagged AS (
  SELECT key, s, n,
         CASE WHEN lag(s) OVER (PARTITION BY key ORDER BY s) = s - 250000 THEN 0 ELSE 1 END AS new_episode
  FROM bursts
),
numbered AS (
  SELECT key, s, n, sum(new_episode) OVER (PARTITION BY key ORDER BY s ROWS UNBOUNDED PRECEDING) AS episode
  FROM flagged
)
SELECT key, make_timestamp(min(s)) AS episode_start, make_timestamp(max(s) + 250000) AS episode_end,
       count(*) AS windows, sum(n) AS ticks
FROM numbered GROUP BY key, episode
"""

BURST_TOP_KEYS = f"""
WITH {_TIMED},
bursts AS (
  SELECT key, us - (((us % 250000) + 250000) % 250000) AS s, count(*) AS n
  FROM timed WHERE key IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
),
per_key AS (
  SELECT key, count(*) AS burst_windows, sum(n) AS burst_ticks FROM bursts GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY burst_windows DESC, burst_ticks DESC, key) AS INTEGER) AS rank,
       key, burst_windows, burst_ticks
FROM per_key ORDER BY burst_windows DESC, burst_ticks DESC, key LIMIT 100
"""

BURST_ROLLUP = f"""
WITH {_TIMED},
sized AS (
  SELECT size_ms, key, us - (((us % (size_ms * 1000)) + size_ms * 1000) % (size_ms * 1000)) AS s
  FROM timed, (VALUES (250::BIGINT), (1000::BIGINT), (60000::BIGINT), (3600000::BIGINT)) AS sizes(size_ms)
)
SELECT CAST(size_ms AS BIGINT) AS size_ms, key, make_timestamp(s) AS window_start, count(*) AS ticks
FROM sized GROUP BY ALL HAVING count(*) >= 2
"""

# The exact answers; the jobs compute them exactly by default.
APPROX_KEY_CARDINALITY = f"""
WITH {_TIMED}
SELECT make_timestamp(us - (((us % 3600000000) + 3600000000) % 3600000000)) AS hour_start,
       count(DISTINCT key) AS keys_estimate
FROM timed WHERE key IS NOT NULL GROUP BY 1
"""

APPROX_HEAVY_KEYS = """
WITH keyed AS (SELECT key FROM ticks WHERE key IS NOT NULL)
SELECT key, count(*) AS clicks_estimate FROM keyed GROUP BY key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM keyed)
"""

HOURLY_EVENT_BURSTS = """
SELECT user_id::VARCHAR AS "Id", count(*) AS "Count",
       strftime(time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL '59 minutes 59 seconds', '%Y-%m-%dT%H:%M:%S.999Z') AS "TimeStamp"
FROM events WHERE ts IS NOT NULL
GROUP BY user_id, time_bucket(INTERVAL 1 HOUR, ts) HAVING count(*) >= 2
"""
