WITH shares AS (
    SELECT segment_column, segment_value, count(*) / (SELECT count(*) FROM loan_book) AS of_rows,
           sum(amount) / (SELECT sum(amount) FROM cleaned_book) AS of_exposure
    FROM book_segments
    WHERE segment_column IN ('loan_category', 'employment_type', 'tier_of_employment', 'home', 'is_verified')
    GROUP BY segment_column, segment_value
)
SELECT segment_column, count(*) AS unique_segments, sum(of_rows ** 2) AS hhi_rows, sum(of_exposure ** 2) AS hhi_exposure,
       first(segment_value ORDER BY of_exposure DESC, segment_value) FILTER (of_exposure > 0) AS top_exposure_segment,
       100 * max(of_exposure) AS top_exposure_share_pct
FROM shares GROUP BY segment_column
