"""Independent SQL (DuckDB dialect) stating the results of the exact typing-game jobs."""

_MATCHES = """
events AS (
  SELECT session_id, word AS text, 0 AS kind, spawn_id AS id, epoch_us(spawned_at) AS us FROM spawns
  UNION ALL
  SELECT session_id, typed, 1, attempt_id, epoch_us(typed_at) FROM attempts WHERE typed IS NOT NULL
),
seen AS (
  SELECT *,
         last_value(CASE WHEN kind = 0 THEN id END IGNORE NULLS) OVER w AS sid,
         last_value(CASE WHEN kind = 0 THEN us END IGNORE NULLS) OVER w AS sus
  FROM events
  WINDOW w AS (PARTITION BY session_id, text ORDER BY us, kind, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY sid ORDER BY us, id) AS rn
  FROM seen WHERE kind = 1 AND sid IS NOT NULL
),
matches AS (
  SELECT sid AS spawn_id, id AS attempt_id, session_id, text AS word, (us - sus) // 1000 AS latency_ms
  FROM firsts WHERE rn = 1 AND us - sus >= 0 AND us - sus < 8400000
)"""

_UNMATCHED = """
unmatched AS (
  SELECT spawn_id, session_id, word,
         CASE WHEN next_us - us < 8400000 THEN 'replaced' ELSE 'expired' END AS outcome
  FROM (
    SELECT *, epoch_us(spawned_at) AS us,
           lead(epoch_us(spawned_at)) OVER (PARTITION BY session_id, word ORDER BY spawned_at, spawn_id) AS next_us
    FROM spawns
  ) s
  WHERE spawn_id NOT IN (SELECT spawn_id FROM matches)
)"""

MATCH_TYPED_WORDS = f"WITH {_MATCHES} SELECT * FROM matches"

UNMATCHED_SPAWNS = f"WITH {_MATCHES}, {_UNMATCHED} SELECT * FROM unmatched"

SESSION_SCORES = f"""
WITH {_MATCHES}, {_UNMATCHED},
sessions AS (SELECT session_id FROM spawns UNION SELECT session_id FROM attempts),
per AS (
  SELECT s.session_id,
         (SELECT count(*) FROM spawns x WHERE x.session_id = s.session_id) AS spawns,
         (SELECT count(*) FROM matches m WHERE m.session_id = s.session_id) AS matched,
         (SELECT count(*) FROM unmatched u WHERE u.session_id = s.session_id AND outcome = 'expired') AS expired,
         (SELECT count(*) FROM unmatched u WHERE u.session_id = s.session_id AND outcome = 'replaced') AS replaced,
         (SELECT count(*) FROM attempts a WHERE a.session_id = s.session_id) AS attempts,
         (SELECT avg(latency_ms) FROM matches m WHERE m.session_id = s.session_id) AS mean_latency_ms
  FROM sessions s
)
SELECT session_id, spawns, matched, expired, replaced, attempts, attempts - matched AS wasted,
       CASE WHEN attempts > 0 THEN matched / attempts END AS accuracy, mean_latency_ms
FROM per
"""

WORD_DIFFICULTY = f"""
WITH {_MATCHES},
drops AS (SELECT word, count(*) AS spawns FROM spawns GROUP BY word),
hits AS (SELECT word, count(*) AS matched, median(latency_ms) AS med FROM matches GROUP BY word)
SELECT d.word, d.spawns, coalesce(h.matched, 0) AS matched,
       coalesce(h.matched, 0) / d.spawns AS hit_rate, CAST(h.med AS DOUBLE) AS median_latency_ms
FROM drops d LEFT JOIN hits h USING (word)
"""

NEAR_MISS_ATTEMPTS = f"""
WITH {_MATCHES},
missed AS (
  SELECT * FROM attempts
  WHERE typed IS NOT NULL AND attempt_id NOT IN (SELECT attempt_id FROM matches)
),
pairs AS (
  SELECT m.attempt_id, m.session_id, m.typed, s.spawn_id, s.word,
         row_number() OVER (PARTITION BY m.attempt_id ORDER BY s.spawned_at DESC, s.spawn_id DESC) AS rn
  FROM missed m JOIN spawns s
    ON s.session_id = m.session_id
   AND lower(s.word) = lower(regexp_replace(m.typed, '^\\s+|\\s+$', '', 'g'))
   AND epoch_us(m.typed_at) - epoch_us(s.spawned_at) >= 0
   AND epoch_us(m.typed_at) - epoch_us(s.spawned_at) < 8400000
)
SELECT attempt_id, session_id, typed, spawn_id, word,
       CASE WHEN typed = word THEN 'repeat' ELSE 'case_or_space' END AS reason
FROM pairs WHERE rn = 1
"""
