WITH ranks AS (
    SELECT feature_1, feature_2, x IS NOT NULL AS complete,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x, (rank() OVER by_y + count(*) OVER by_y) / 2 AS y
    FROM measure_pairs
    WINDOW by_x AS (PARTITION BY feature_1, feature_2 ORDER BY x NULLS LAST),
           by_y AS (PARTITION BY feature_1, feature_2 ORDER BY y NULLS LAST)
)
SELECT feature_1, feature_2, count(*) FILTER (complete) AS pair_count,
       if(var_pop(x) FILTER (complete) > 0 AND var_pop(y) FILTER (complete) > 0, corr(x, y) FILTER (complete), NULL)
           AS correlation
FROM ranks GROUP BY feature_1, feature_2
