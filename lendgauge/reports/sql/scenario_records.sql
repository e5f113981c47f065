-- Every record as it is, under the scenario name '', and each test record under the what-if changes that apply to it.
WITH changes(scenario, rate, amount_factor, income_factor, delinquencies, loans) AS (
    VALUES ('', NULL, NULL, NULL, NULL, NULL),
           ('rate_16', 16, NULL, NULL, NULL, NULL), ('rate_12', 12, NULL, NULL, NULL, NULL),
           ('rate_8', 8, NULL, NULL, NULL, NULL), ('amount_10', NULL, 0.9, NULL, NULL, NULL),
           ('amount_20', NULL, 0.8, NULL, NULL, NULL), ('amount_30', NULL, 0.7, NULL, NULL, NULL),
           ('income_10', NULL, NULL, 1.1, NULL, NULL), ('income_20', NULL, NULL, 1.2, NULL, NULL),
           ('income_30', NULL, NULL, 1.3, NULL, NULL), ('combined', NULL, 0.8, 1.2, NULL, NULL),
           ('no_delinquency', NULL, NULL, NULL, 0, NULL), ('one_loan', NULL, NULL, NULL, NULL, 1),
           ('no_loans', NULL, NULL, NULL, NULL, 0)
), changed AS (
    SELECT scenario, book.* REPLACE (
               coalesce(rate, interest_rate) AS interest_rate, amount * coalesce(amount_factor, 1) AS amount,
               total_income_pa * coalesce(income_factor, 1) AS total_income_pa,
               coalesce(delinquencies, delinq_2yrs) AS delinq_2yrs, coalesce(loans, number_of_loans) AS number_of_loans)
    FROM cleaned_book book, changes
    WHERE (scenario = '' OR split = 'test') AND (rate IS NULL OR interest_rate > rate)
      AND (amount_factor IS NULL OR amount > 0) AND (income_factor IS NULL OR total_income_pa > 0)
      AND (delinquencies IS NULL OR delinq_2yrs > 0)
      AND (loans IS NULL OR if(loans = 1, number_of_loans > 1, number_of_loans = 1))
)
SELECT * REPLACE (if(total_income_pa > 0, amount / total_income_pa, NULL) AS loan_to_income_ratio) FROM changed
