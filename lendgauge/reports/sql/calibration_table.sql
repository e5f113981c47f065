WITH ranked AS (
    SELECT *, greatest(ceil(10 * (row_number() OVER (PARTITION BY model_name ORDER BY score, score_id) - 1)
                            / greatest(count(*) OVER (PARTITION BY model_name) - 1, 1)), 1)::INT AS score_band
    FROM usable_scores WHERE split = 'validation'
)
SELECT model_name, score_band, count(*) AS row_count, avg(defaulter) AS observed_default_rate,
       avg(score) AS average_probability, avg(score) - avg(defaulter) AS calibration_gap
FROM ranked GROUP BY ALL
