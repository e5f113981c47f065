SELECT column_name, count(x) AS non_null_count, count(DISTINCT value) AS unique_values,
       unique_values / greatest(non_null_count, 1) AS unique_ratio,
       CASE WHEN count(*) FILTER (x NOT IN (0, 1)) = 0 THEN 'binary_flag'
            WHEN column_name = 'defaulter' THEN 'target'
            WHEN bool_or(abs(x - round(x)) > 1e-8 + 1e-5 * abs(round(x))) THEN 'mathematical_numeric'
            WHEN unique_ratio >= 0.95 THEN 'likely_identifier'
            WHEN unique_values <= 15 THEN 'low_cardinality_numeric_or_ordinal'
            ELSE 'mathematical_numeric' END AS inferred_type
FROM (SELECT *, TRY_CAST(value AS DOUBLE) AS x FROM book_cells)
WHERE stage = 'cleaned' AND origin != 'feature' AND NOT is_text
GROUP BY column_name
