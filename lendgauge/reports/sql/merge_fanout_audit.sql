WITH copies AS (
    SELECT greatest((SELECT count(*) FROM employment s WHERE s.user_id IS NOT DISTINCT FROM l.user_id), 1)::HUGEINT
           * greatest((SELECT count(*) FROM personal_information s WHERE s.user_id IS NOT DISTINCT FROM l.user_id), 1)
               AS factor,
           outcomes.*
    FROM loan_information l
    LEFT JOIN (
        SELECT user_id, count(*) AS n, count_if(defaulter = 1) AS bad, count_if(defaulter IN (0, 1)) AS known
        FROM other_information GROUP BY ALL
    ) outcomes ON outcomes.user_id IS NOT DISTINCT FROM l.user_id
)
SELECT 'safe_sequence_merge' AS merge_method, count(*)::DECIMAL(38, 0) AS row_count,
       avg(defaulter) FILTER (defaulter IN (0, 1)) AS default_rate
FROM ingest_sheets
UNION ALL
SELECT 'direct_user_id_many_to_many_audit_only', coalesce(sum(factor * coalesce(n, 1)), 0)::DECIMAL(38, 0),
       sum(factor * bad) / nullif(sum(factor * known), 0)
FROM copies
