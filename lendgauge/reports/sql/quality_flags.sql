SELECT row_id, COLUMNS('_flag$|data_quality|_to_amount_ratio$')
FROM cleaned_book
