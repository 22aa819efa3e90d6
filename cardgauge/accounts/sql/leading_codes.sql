-- Per account, code column and window: the codes tied for the greatest spend, and that spend per day.
WITH coded AS (
    SELECT *, unnest([1, 7, 30, 60, 90]) AS days
    FROM (
        SELECT orig_account_nbr, age, tran_amount, unnest(['mcc', 'entry', 'country']) AS field,
            unnest([mcc, entry_mode, country_cd]) AS code
        FROM account_auths)
    WHERE tran_amount IS NOT NULL AND (field != 'entry' OR code IN ('05', '01', '10', '91'))
), leaders AS (
    SELECT orig_account_nbr, field, days, code, sum(tran_amount) AS spend
    FROM coded
    WHERE age BETWEEN 1 AND days
    GROUP BY orig_account_nbr, field, days, code
    QUALIFY rank() OVER (PARTITION BY orig_account_nbr, field, days ORDER BY spend DESC) = 1
)
SELECT orig_account_nbr, field, days,
    coalesce(list(code ORDER BY code DESC) FILTER (code IS NOT NULL), []) AS codes, max(spend) / days AS per_day
FROM leaders
GROUP BY orig_account_nbr, field, days
UNION ALL BY NAME
SELECT DISTINCT orig_account_nbr FROM account_auths
