-- The lifetime totals of the run days from 11 to 16 July 2024, each computed afresh.
SELECT DATE '2024-07-11' AS as_of_date, DATE '2024-07-10' AS previous_run_day, * FROM account_lifetime_totals__2024_07_11
UNION ALL SELECT DATE '2024-07-12', DATE '2024-07-11', * FROM account_lifetime_totals__2024_07_12
UNION ALL SELECT DATE '2024-07-13', DATE '2024-07-12', * FROM account_lifetime_totals__2024_07_13
UNION ALL SELECT DATE '2024-07-15', DATE '2024-07-13', * FROM account_lifetime_totals__2024_07_15
UNION ALL SELECT DATE '2024-07-16', DATE '2024-07-15', * FROM account_lifetime_totals__2024_07_16
