-- Per stage of the run log (exact repeats once): entries, errors, error rate, last success, last error detail.
WITH log AS (SELECT DISTINCT * FROM run_history)
SELECT stage,
       count(*) AS entries,
       count(*) FILTER (WHERE status = 'error') AS errors,
       round_even(count(*) FILTER (WHERE status = 'error') * 1.0 / count(*) * 10000, 0) / 10000 + 0.0 AS error_rate,
       max(logged_at) FILTER (WHERE status = 'success') AS last_success,
       arg_max(detail, (logged_at, detail)) FILTER (WHERE status = 'error') AS last_error_detail
FROM log
GROUP BY stage
