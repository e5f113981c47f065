WITH cells AS (
    SELECT id AS row_id, label, high_risk, column_name, value, is_text, TRY_CAST(value AS DOUBLE) AS number
    FROM book_cells JOIN score_portfolio ON row_id = id
    WHERE stage = 'cleaned' AND split = 'test' AND column_name IN (SELECT raw_feature FROM driver_contributions)
), middles AS (
    SELECT column_name, median(number) AS middle FROM cells WHERE NOT is_text
    GROUP BY column_name HAVING count(DISTINCT number) > 3
), conditions AS (
    SELECT row_id, column_name, place, value, middle, count(*) OVER (PARTITION BY row_id) AS needed,
           CASE WHEN number >= middle THEN '>=' WHEN number < middle THEN '<' ELSE '==' END AS operator
    FROM (
        SELECT row_id, raw_feature AS column_name,
               row_number() OVER (PARTITION BY row_id ORDER BY min((-contribution, feature))) AS place
        FROM driver_contributions WHERE contribution > 0 GROUP BY row_id, raw_feature
    ) JOIN cells USING (row_id, column_name) LEFT JOIN middles USING (column_name)
    WHERE high_risk AND place <= 3
), matches AS (
    SELECT rule.row_id, member.high_risk, member.label
    FROM conditions rule JOIN cells member USING (column_name)
    WHERE CASE operator WHEN '>=' THEN member.number >= middle WHEN '<' THEN member.number < middle
                        ELSE member.value IS NOT DISTINCT FROM rule.value END
    GROUP BY rule.row_id, needed, member.row_id, member.high_risk, member.label HAVING count(*) = needed
), rules AS (
    SELECT row_id, list(column_name ORDER BY place) AS names, list(operator ORDER BY place) AS signs
    FROM conditions GROUP BY row_id
)
SELECT row_id, coalesce(names, []) AS rule_columns, coalesce(signs, []) AS operators,
       count(matches.high_risk) AS covered_rows,
       covered_rows / (SELECT count(*) FROM loan_book WHERE split = 'test') AS coverage,
       avg(matches.high_risk::INT) AS high_risk_precision, avg(label) FILTER (label IN (0, 1)) AS observed_default_rate
FROM (SELECT DISTINCT row_id FROM cells WHERE high_risk) LEFT JOIN rules USING (row_id) LEFT JOIN matches USING (row_id)
GROUP BY row_id, names, signs
