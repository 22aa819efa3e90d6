-- Changed cards per column between each month of statements and the next.
WITH unambiguous AS (
    SELECT * FROM (SELECT DISTINCT * FROM card_statements)
    QUALIFY count(*) OVER (PARTITION BY file_month, current_account_nbr) = 1
), cells AS (
    SELECT * FROM unambiguous UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        portfolio, billing_cycle_date, external_status, credit_limit_amt, curr_mnth_balance_amt, writeoff_amt))
), pairs AS (
    SELECT qa.file_month AS qa_month, dev.file_month AS dev_month, column_name, qa.cell AS qa_cell, dev.cell AS dev_cell,
        qa.cell IS DISTINCT FROM dev.cell AS changed
    FROM cells AS qa
    JOIN cells AS dev USING (current_account_nbr, column_name)
)
SELECT qa_month, dev_month, column_name, count(changed) AS compared_keys, count(*) FILTER (changed) AS changed_keys,
    count(*) FILTER (changed AND dev_cell IS NULL) AS became_null, count(*) FILTER (changed AND qa_cell IS NULL) AS was_null
FROM (
    SELECT *, unnest(['portfolio', 'billing_cycle_date', 'external_status', 'credit_limit_amt', 'curr_mnth_balance_amt',
        'writeoff_amt']) AS column_name
    FROM statement_steps)
LEFT JOIN pairs USING (qa_month, dev_month, column_name)
GROUP BY ALL
