WITH counts AS (
    SELECT sheet, column_name, is_double, is_number, value, count(*) AS copies FROM sheet_cells GROUP BY ALL
), columns AS (
    SELECT sheet, column_name, is_double, is_number, sum(copies)::BIGINT AS n, count(value) AS unique_values,
           coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS gaps,
           first(value ORDER BY copies DESC, if(is_number, value::DOUBLE, 0), value) FILTER (value IS NOT NULL) AS top,
           max(copies) FILTER (value IS NOT NULL) AS top_copies
    FROM counts GROUP BY ALL
)
SELECT sheet, column_name,
       CASE WHEN column_name = 'defaulter' THEN 'target'
            WHEN column_name = 'user_id' THEN 'identifier'
            WHEN column_name IN ('total_payment', 'received_principal', 'interest_received')
                THEN 'repayment_or_leakage_monitoring_only'
            WHEN column_name IN ('gender', 'married', 'pincode', 'social_profile', 'home')
                THEN 'sensitive_or_proxy_review'
            WHEN is_number THEN 'numeric_feature' ELSE 'categorical_feature' END AS column_role,
       n AS row_count, gaps AS missing_count, 100 * gaps / n AS missing_pct, unique_values,
       unique_values / greatest(n - gaps, 1) AS unique_ratio,
       if(is_double, NULL, top) AS top_value, if(is_double, top::DOUBLE, NULL) AS top_number,
       100 * top_copies / (n - gaps) AS top_share_pct
FROM columns
