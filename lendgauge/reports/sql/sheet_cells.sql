-- Every cell of the four sheets. NaN counts as null, and -0.0 as 0.
WITH sheets AS (
    SELECT 'loan_information' AS sheet, * FROM (SELECT source_row AS id, COLUMNS(* EXCLUDE source_row)::VARCHAR
        FROM loan_information) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'employment', * FROM (SELECT source_row AS id, COLUMNS(* EXCLUDE source_row)::VARCHAR
        FROM employment) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'personal_information', * FROM (SELECT source_row AS id, COLUMNS(* EXCLUDE source_row)::VARCHAR
        FROM personal_information) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'other_information', * FROM (SELECT source_row AS id, COLUMNS(* EXCLUDE source_row)::VARCHAR
        FROM other_information) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
)
SELECT sheet, id, column_name,
       regexp_matches(column_name, 'amount|interest|total_|principal') AS is_double,
       is_double OR regexp_matches(column_name, 'user_id|years|dependents|delinq|number_of|defaulter') AS is_number,
       CASE WHEN NOT is_double THEN cell WHEN NOT isnan(cell::DOUBLE) THEN (cell::DOUBLE + 0.0)::VARCHAR END AS value
FROM sheets
