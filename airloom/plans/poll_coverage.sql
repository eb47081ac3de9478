-- Polls due and landed per registered place and day; complete polls are left out, as they need the bodies parsed.
WITH places AS (
    SELECT lower(trim(city, ' ')) AS place, active, poll_minutes, added_at::DATE AS added
    FROM locations
    QUALIFY row_number() OVER (PARTITION BY lower(trim(city, ' ')) ORDER BY location_id DESC) = 1
), landed AS (
    SELECT lower(trim(city, ' ')) AS place, fetched_at_utc::DATE AS poll_date, count(DISTINCT fetched_at_utc) AS polls
    FROM landed_payloads GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(poll_date), max(poll_date), INTERVAL 1 DAY))::DATE AS poll_date FROM landed
), due AS (
    SELECT place, poll_date, CASE WHEN poll_minutes > 0 THEN 1440.0 / poll_minutes END::DOUBLE AS expected
    FROM places JOIN days ON poll_date >= added WHERE active
)
SELECT place, poll_date, place IN (SELECT place FROM places) AS registered,
       CASE WHEN due.place IS NULL THEN 0.0 ELSE expected END AS expected_polls,
       coalesce(polls, 0) AS landed_polls
FROM due FULL JOIN landed USING (place, poll_date)
