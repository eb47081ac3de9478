-- Each provider response of a poll once: greatest ingested_at, then greatest body.
SELECT city, fetched_at_utc, provider, body, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY city, fetched_at_utc, provider
                               ORDER BY ingested_at DESC, body DESC) AS rn
  FROM landed_payloads
)
WHERE rn = 1
