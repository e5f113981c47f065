SELECT stage, column_name, count(*) - count(value) AS missing_count, 100 * missing_count / count(*) AS missing_pct,
       count(DISTINCT value) AS unique_values,
       CASE WHEN missing_pct = 0 THEN 'No' WHEN missing_pct <= 5 THEN 'Low' WHEN missing_pct <= 20 THEN 'Moderate'
            WHEN missing_pct <= 50 THEN 'High' ELSE 'Severe' END || ' missingness' AS severity
FROM book_cells WHERE origin = 'record' GROUP BY stage, column_name
