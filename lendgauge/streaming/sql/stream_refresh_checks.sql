WITH loads AS (
    SELECT loaded_at::DATE AS load_date, amount, user_id IS NULL OR record_sequence IS NULL AS lacks_key,
           row_number() OVER (PARTITION BY user_id, record_sequence ORDER BY loaded_at) > 1 AS seen_before,
           100 * count(*) FILTER (split = 'train' AND amount IS NULL) OVER ()
               / nullif(count(*) FILTER (split = 'train') OVER (), 0) AS baseline_missing_pct
    FROM cleaned_book
)
SELECT load_date, count(*) AS row_count, count(*) FILTER (lacks_key) AS null_key_count,
       count(*) FILTER (seen_before AND NOT lacks_key) AS repeated_key_count,
       100 * (count(*) - count(amount)) / count(*) AS amount_missing_pct, baseline_missing_pct,
       CASE WHEN coalesce(baseline_missing_pct, 0) = 0 THEN 'not_available'
            WHEN amount_missing_pct >= 1.5 * baseline_missing_pct THEN 'breach'
            WHEN amount_missing_pct >= 1.25 * baseline_missing_pct THEN 'warning'
            ELSE 'within_limit' END AS missingness_status
FROM loads GROUP BY load_date, baseline_missing_pct
