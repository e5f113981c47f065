WITH records AS (
    SELECT sheet, list(value ORDER BY column_name) AS cells, max(value) FILTER (column_name = 'user_id') AS user_id
    FROM sheet_cells GROUP BY sheet, id
)
SELECT sheet, count(*) AS row_count, max(len(cells))::INT AS column_count,
       count(DISTINCT user_id) AS unique_id_count,
       count(*) - count(DISTINCT [user_id]) AS duplicate_id_count,
       max(of_id) AS max_records_per_id,
       sum(len(cells) - list_count(cells))::BIGINT AS missing_value_count,
       count(*) - count(DISTINCT cells) AS full_duplicate_rows,
       if(duplicate_id_count > 0, 'use_user_id_plus_record_sequence', 'user_id_unique_in_sheet') AS merge_grain
FROM (SELECT *, count(*) OVER (PARTITION BY sheet, user_id) AS of_id FROM records)
GROUP BY sheet
