WITH cells AS (
    SELECT row_id, segment_column AS feature, segment_value AS level
    FROM book_segments JOIN categorical_cardinality ON column_name = segment_column WHERE unique_values <= 50
), margins AS (
    SELECT feature, level, count(*) AS size, count(*) OVER (PARTITION BY feature)::INT AS levels,
           sum(count(*)) OVER (PARTITION BY feature) AS n
    FROM cells GROUP BY feature, level
), expected AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2, a.level AS level_1, b.level AS level_2,
           a.levels AS levels_1, b.levels AS levels_2, a.n, a.size * b.size / a.n AS expected
    FROM margins a JOIN margins b ON a.feature < b.feature WHERE least(a.levels, b.levels) >= 2
), observed AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2, a.level AS level_1, b.level AS level_2, count(*) AS observed
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature < b.feature GROUP BY ALL
)
SELECT feature_1, feature_2, levels_1, levels_2,
       sum(greatest(abs(coalesce(observed, 0) - expected) - if(levels_1 * levels_2 = 4, 0.5, 0), 0) ** 2 / expected)
           AS chi_square,
       sqrt(chi_square / (n * (least(levels_1, levels_2) - 1))) AS cramers_v
FROM expected LEFT JOIN observed USING (feature_1, feature_2, level_1, level_2)
GROUP BY feature_1, feature_2, levels_1, levels_2, n
