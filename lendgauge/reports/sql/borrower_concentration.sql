WITH borrowers AS (
    SELECT coalesce(sum(amount), 0) AS owed, row_number() OVER (ORDER BY coalesce(sum(amount), 0)) AS place,
           count(*) OVER () AS n
    FROM cleaned_book WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT count(*) AS borrower_count, coalesce(sum(owed), 0) AS total_exposure,
       100 * sum(owed) FILTER (n - place < ceil(n / 100)) / nullif(sum(owed), 0) AS top_1pct_share_pct,
       100 * sum(owed) FILTER (n - place < ceil(n * 5 / 100)) / nullif(sum(owed), 0) AS top_5pct_share_pct,
       100 * sum(owed) FILTER (n - place < ceil(n * 10 / 100)) / nullif(sum(owed), 0) AS top_10pct_share_pct,
       100 * sum(owed) FILTER (n - place < ceil(n * 20 / 100)) / nullif(sum(owed), 0) AS top_20pct_share_pct,
       2 * sum(owed * place) / (count(*) * nullif(sum(owed), 0)) - (count(*) + 1) / count(*) AS gini,
       sum(owed ** 2) / nullif(sum(owed), 0) ** 2 AS hhi
FROM borrowers
