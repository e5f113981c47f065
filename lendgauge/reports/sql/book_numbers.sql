-- Each cleaned record once per numeric column.
SELECT feature, value + 0.0 AS value, if(defaulter IN (0, 1), defaulter, NULL) AS outcome,
       feature NOT IN ('tenure_years', 'dependents', 'number_of_loans') AS is_measure,
       feature IN ('amount', 'interest_rate', 'tenure_years', 'total_income_pa', 'dependents', 'loan_to_income_ratio')
           AS is_application,
       book.*
FROM (
    SELECT row_id AS id,
           COLUMNS('^(amount|interest_r\w+|total_income_pa|total_payment|received_principal|tenure_years)$')::DOUBLE,
           COLUMNS('^(dependents|delinq_2yrs|number_of_loans|\w+_ratio)$')::DOUBLE
    FROM cleaned_book
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE id)))
JOIN cleaned_book book ON book.row_id = id
