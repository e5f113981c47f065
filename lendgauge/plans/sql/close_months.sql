WITH keyed AS (
    SELECT * FROM cleaned_book WHERE user_id IS NOT NULL AND record_sequence IS NOT NULL
), valid AS (
    SELECT * FROM outcome_updates
    WHERE user_id IS NOT NULL AND record_sequence IS NOT NULL AND observed_at IS NOT NULL AND defaulter IN (0, 1)
), closes AS (
    SELECT date_trunc('month', loaded_at)::DATE AS close_month FROM keyed
    UNION SELECT date_trunc('month', observed_at)::DATE FROM valid
), loads AS (
    SELECT * FROM closes JOIN keyed ON date_trunc('month', loaded_at) <= close_month
    QUALIFY row_number() OVER (PARTITION BY close_month, user_id, record_sequence ORDER BY loaded_at DESC, row_id DESC) = 1
), reports AS (
    SELECT * FROM closes JOIN valid ON date_trunc('month', observed_at) <= close_month
    QUALIFY row_number() OVER (PARTITION BY close_month, user_id, record_sequence ORDER BY observed_at DESC, update_id DESC) = 1
), records AS (
    SELECT close_month, reported_at, amount, coalesce(reports.defaulter, loads.defaulter) AS label,
           lag(label) OVER (PARTITION BY user_id, record_sequence ORDER BY close_month) AS label_before
    FROM loads LEFT JOIN reports USING (close_month, user_id, record_sequence)
)
SELECT close_month, date_trunc('month', reported_at)::DATE AS cohort_month, count(*) AS record_count,
       count(*) FILTER (label IN (0, 1)) AS labelled_count, count(*) FILTER (label = 1) AS default_count,
       default_count / nullif(labelled_count, 0) AS realised_default_rate,
       coalesce(sum(amount) FILTER (label = 1), 0) AS defaulted_exposure,
       count(*) FILTER (label = 1 AND label_before IS DISTINCT FROM 1) AS new_defaults,
       count(*) FILTER (label_before = 1 AND label IS DISTINCT FROM 1) AS withdrawn_defaults
FROM records WHERE reported_at IS NOT NULL GROUP BY close_month, cohort_month
