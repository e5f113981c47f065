WITH l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_row) AS k FROM loan_information),
     e AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_row) AS k FROM employment),
     p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_row) AS k FROM personal_information),
     o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_row) AS k FROM other_information)
SELECT l.source_row, l.user_id, l.k AS record_sequence,
       l.* EXCLUDE (source_row, user_id, k), e.* EXCLUDE (source_row, user_id, k),
       p.* EXCLUDE (source_row, user_id, k), o.* EXCLUDE (source_row, user_id, k)
FROM l
LEFT JOIN e ON e.user_id IS NOT DISTINCT FROM l.user_id AND e.k = l.k
LEFT JOIN p ON p.user_id IS NOT DISTINCT FROM l.user_id AND p.k = l.k
LEFT JOIN o ON o.user_id IS NOT DISTINCT FROM l.user_id AND o.k = l.k
