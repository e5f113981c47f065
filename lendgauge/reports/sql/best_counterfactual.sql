SELECT *, count(*) OVER record::INT AS scenario_count, count(*) FILTER (crosses_below) OVER record::INT AS crossing_count
FROM counterfactual_scenarios WINDOW record AS (PARTITION BY row_id)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY crosses_below DESC, probability_reduction DESC, scenario) = 1
