-- For each pair of measures, the records that have both.
SELECT a.feature AS feature_1, b.feature AS feature_2,
       if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
FROM book_numbers a JOIN book_numbers b ON a.row_id = b.row_id AND a.feature < b.feature
WHERE a.is_measure AND b.is_measure
