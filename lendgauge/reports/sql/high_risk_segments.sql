WITH lifted AS (
    SELECT segment_column, segment_value, row_count, default_rate_pct,
           default_rate_pct / (SELECT nullif(100 * sum(defaulter) / count(*), 0) FROM loan_book WHERE defaulter IN (0, 1))
               AS default_rate_lift,
           exposure, exposure * default_rate_pct / 100 AS exposure_at_risk
    FROM segment_risk
)
SELECT *, row_number() OVER (ORDER BY default_rate_lift DESC, row_count DESC, segment_column, segment_value)::INT
              AS risk_rank
FROM lifted WHERE row_count >= 250 AND default_rate_lift >= 1.25
