WITH levels AS (
    SELECT column_name, value, count(*) AS copies
    FROM book_cells WHERE stage = 'cleaned' AND origin = 'record' AND is_text GROUP BY ALL
)
SELECT column_name, coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS missing_count,
       count(value) AS unique_values,
       first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
       100 * max(copies) FILTER (value IS NOT NULL) / sum(copies) FILTER (value IS NOT NULL) AS top_share_pct,
       CASE WHEN unique_values <= 1 THEN 'single_value' WHEN unique_values <= 10 THEN 'low_cardinality'
            WHEN unique_values <= 50 THEN 'medium_cardinality' WHEN unique_values <= 500 THEN 'high_cardinality'
            ELSE 'very_high_cardinality' END AS cardinality_level
FROM levels GROUP BY column_name
