SELECT model_name AS operational_model, threshold AS operating_threshold,
       (SELECT count(*) FROM loan_book) AS modeling_rows,
       (SELECT avg(defaulter) FROM loan_book WHERE defaulter IN (0, 1)) AS portfolio_default_rate,
       test_recall, test_precision, test_review_rate, test_business_cost,
       if(test_review_rate > 0.95, 1, test_review_rate + 0.05) AS review_rate_warning,
       if(test_review_rate > 0.90, 1, test_review_rate + 0.10) AS review_rate_breach,
       if(test_recall < 0.05, 0, test_recall - 0.05) AS recall_warning,
       if(test_recall < 0.10, 0, test_recall - 0.10) AS recall_breach,
       if(test_precision < 0.03, 0, test_precision - 0.03) AS precision_warning,
       if(test_precision < 0.05, 0, test_precision - 0.05) AS precision_breach,
       0.10::DOUBLE AS psi_warning, 0.25::DOUBLE AS psi_breach
FROM select_operating_threshold WHERE operational_rank = 1
