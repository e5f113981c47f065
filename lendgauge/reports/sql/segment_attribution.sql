WITH effects AS (
    SELECT row_id, raw_feature, sum(contribution) AS effect
    FROM driver_contributions JOIN explain_champion USING (raw_feature) WHERE importance_rank <= 8 GROUP BY ALL
)
SELECT segment_column, segment_value, raw_feature, count(*) AS segment_row_count, avg(abs(effect)) AS mean_abs_effect,
       avg(effect) AS mean_effect, avg((effect > 0)::INT) AS positive_share
FROM effects JOIN business_segments USING (row_id) GROUP BY ALL HAVING count(*) >= 100
