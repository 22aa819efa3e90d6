-- Rows per load day once exact repeats are gone from the week before the run day.
WITH landed AS (
    SELECT * FROM card_auths WHERE $run_day - as_of_date NOT BETWEEN 1 AND 7
    UNION ALL
    SELECT DISTINCT * FROM card_auths WHERE $run_day - as_of_date BETWEEN 1 AND 7
)
SELECT as_of_date, count(*) AS row_count, coalesce(sum(tran_amount), 0)::DOUBLE AS total_amt,
    as_of_date = max(as_of_date) OVER () AS is_latest
FROM landed
GROUP BY as_of_date
