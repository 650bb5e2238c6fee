SELECT file_name, count(*) AS line_count,
    count(*) FILTER (verdict = 'skipped') AS skipped_count,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape_count,
    count(*) FILTER (verdict = 'bad_number') AS bad_number_count,
    count(*) FILTER (verdict = 'accepted') AS accepted_count,
    count(*) FILTER (verdict = 'accepted' AND transaction_date IS NULL) AS bad_date_count,
    count(*) FILTER (verdict = 'accepted' AND amount IS NULL) AS no_amount_count
FROM csv_rows
GROUP BY file_name
