-- Responses whose first delivery landed more than an hour after the poll.
SELECT city, fetched_at_utc, provider,
       min(ingested_at) AS first_ingested_at,
       round_even(epoch_us(min(ingested_at) - fetched_at_utc) / 60000000.0 * 100, 0) / 100 + 0.0 AS delay_minutes,
       count(*) AS deliveries
FROM landed_payloads
GROUP BY city, fetched_at_utc, provider
HAVING epoch_us(min(ingested_at) - fetched_at_utc) > 3600000000
