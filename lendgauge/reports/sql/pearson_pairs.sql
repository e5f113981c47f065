SELECT feature_1, feature_2, count(x) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
       coalesce(abs(correlation) >= 0.8, false) AS is_high
FROM measure_pairs GROUP BY feature_1, feature_2
