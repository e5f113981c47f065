SELECT column_name,
       count(*) FILTER (value IS NULL AND label = 1) AS missing_count_default,
       count(*) FILTER (value IS NULL AND label = 0) AS missing_count_non_default,
       100 * missing_count_default / greatest(sum(label), 1) AS missing_pct_default,
       100 * missing_count_non_default / greatest(sum(1 - label), 1) AS missing_pct_non_default,
       abs(missing_pct_default - missing_pct_non_default) AS missing_gap,
       100 * avg(label) FILTER (value IS NULL) AS default_pct_when_missing,
       100 * avg(label) FILTER (value IS NOT NULL) AS default_pct_when_present,
       abs(default_pct_when_missing - default_pct_when_present) AS default_gap
FROM book_cells
WHERE stage = 'cleaned' AND origin IN ('record', 'ratio') AND label IN (0, 1)
GROUP BY column_name HAVING count(value) < count(*)
