WITH months AS (
    SELECT model_name, date_trunc('month', scored_at)::DATE AS score_month,
           MAP {'review_rate': avg(flagged), 'default_rate': avg(defaulter),
                'recall': avg(flagged) FILTER (defaulter = 1), 'precision': avg(defaulter) FILTER (flagged = 1),
                'business_cost': sum(5000 * defaulter * (1 - flagged) + 500 * flagged * (1 - defaulter))::DOUBLE} AS kpis
    FROM (SELECT *, (score >= 0.56)::INT AS flagged FROM usable_scores) WHERE scored_at IS NOT NULL GROUP BY 1, 2
), levels AS (
    SELECT limit_id, level, contains(typed, '<') AS is_floor,
           TRY_CAST(regexp_extract(replace(typed, ',', ''), '[+-]?(\d+\.?\d*|\.\d+)') AS DOUBLE) AS number,
           CASE WHEN trim(typed) ILIKE '%m' THEN number * 1000000 WHEN contains(typed, '%') THEN number / 100
                ELSE number END AS value
    FROM risk_limits UNPIVOT INCLUDE NULLS (typed FOR level IN (warning_limit, breach_limit))
)
SELECT model_name, score_month, l.limit_id, kpis[lower(trim(metric))] AS kpi_value,
       w.value AS warning_value, b.value AS breach_value,
       CASE WHEN kpi_value IS NULL OR b.value IS NULL THEN 'baseline_only'
            WHEN if(b.is_floor, kpi_value <= b.value, kpi_value >= b.value) THEN 'breach'
            WHEN if(w.is_floor, kpi_value <= w.value, kpi_value >= w.value) THEN 'warning'
            ELSE 'within_limit' END AS status
FROM months, risk_limits l
JOIN levels w ON w.limit_id = l.limit_id AND w.level = 'warning_limit'
JOIN levels b ON b.limit_id = l.limit_id AND b.level = 'breach_limit'
