"""Independent SQL (DuckDB dialect) stating the results of the exact request jobs."""

REQUEST_RETRIES = """
WITH ordered AS (
  SELECT request_id, received_at,
         epoch_us(received_at) - lag(epoch_us(received_at)) OVER w AS gap_us,
         w_seq
  FROM (
    SELECT *, row_number() OVER (ORDER BY request_id) AS w_seq FROM sms_requests
  ) r
  WINDOW w AS (PARTITION BY url, body ORDER BY received_at, request_id)
),
flagged AS (
  SELECT *, gap_us IS NOT NULL AND gap_us <= 30000000 AS retry FROM ordered
),
chained AS (
  SELECT f.*,
         last_value(CASE WHEN NOT retry THEN request_id END IGNORE NULLS) OVER (
           PARTITION BY s.url, s.body ORDER BY f.received_at, f.request_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS original_id
  FROM flagged f JOIN sms_requests s USING (request_id)
)
SELECT request_id, original_id, (gap_us - (((gap_us % 1000) + 1000) % 1000)) // 1000 AS gap_ms
FROM chained WHERE retry
"""
