-- Resent, undated, late and early authorisations per load day.
SELECT as_of_date, loaded_rows, count(outcome) AS new_auths, loaded_rows - count(outcome) AS repeated_rows,
    count(outcome) FILTER (tran_date IS NULL) AS undated_auths,
    count(*) FILTER (tran_date < as_of_date) AS late_auths,
    count(*) FILTER (tran_date > as_of_date) AS early_auths,
    coalesce(sum(tran_amount) FILTER (tran_date < as_of_date), 0)::DOUBLE AS late_amt,
    max(as_of_date - tran_date)::INT AS max_lag_days
FROM (SELECT as_of_date, count(*) AS loaded_rows FROM card_auths GROUP BY ALL)
LEFT JOIN auth_normalize USING (as_of_date)
GROUP BY as_of_date, loaded_rows
