WITH dated AS (
    SELECT *, loaded_at <= reported_at + INTERVAL 168 HOUR AS timely
    FROM cleaned_book JOIN score_portfolio USING (row_id) WHERE reported_at <= loaded_at
), windowed AS (
    SELECT *, date_trunc('week', reported_at)::DATE - 7 * back::INT AS window_start FROM dated, range(4) weeks(back)
)
SELECT window_start, window_start + 28 AS window_end, count(*) FILTER (timely) AS row_count,
       count(*) FILTER (NOT timely) AS late_count, count(*) FILTER (timely AND defaulter = 1) AS default_count,
       count(*) FILTER (timely AND amount IS NULL) AS amount_missing_count,
       coalesce(sum(amount) FILTER (timely), 0) AS total_exposure, avg(high_risk::INT) FILTER (timely) AS review_rate,
       avg(predicted_default_probability) FILTER (timely) AS average_score,
       coalesce((SELECT max(reported_at) FROM dated WHERE timely) >= window_start + 35, false) AS is_closed
FROM windowed GROUP BY window_start
