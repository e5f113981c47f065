SELECT feature, raw_feature, avg(abs(contribution)) AS mean_abs_contribution, avg(contribution) AS mean_contribution,
       avg((contribution > 0)::INT) AS positive_share
FROM driver_contributions GROUP BY ALL
