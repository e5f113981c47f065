-- Each cleaned record once per column that can segment it, with null as the segment 'Missing'.
SELECT segment_column, coalesce(level, 'Missing') AS segment_value, level IS NULL AS is_null,
       if(defaulter IN (0, 1), defaulter, NULL) AS outcome, book.*
FROM (
    SELECT row_id AS id,
           COLUMNS(lambda name: NOT regexp_matches(name, '_id$|_at$|_ratio$|^(amount|interest_r\w+|total_\w+[^g])$'))::VARCHAR
    FROM cleaned_book
) UNPIVOT INCLUDE NULLS (level FOR segment_column IN (COLUMNS(* EXCLUDE id)))
JOIN cleaned_book book ON book.row_id = id
