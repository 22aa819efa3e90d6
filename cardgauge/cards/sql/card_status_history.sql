-- Each card's periods of equal status and credit limit, rebuilt from all months.
WITH cycles AS (
    SELECT current_account_nbr,
        if(billing_cycle_date SIMILAR TO '\d{4}-\d\d-\d\d' AND billing_cycle_date >= '0001',
            try_cast(billing_cycle_date AS DATE), NULL) AS valid_from,
        CASE coalesce(external_status, 'A') WHEN 'A' THEN 'open' WHEN 'Z' THEN 'written_off' ELSE 'closed' END AS status,
        if(credit_limit_amt SIMILAR TO '-?\d+(\.\d+)?', try_cast(credit_limit_amt AS DOUBLE), NULL) AS credit_limit
    FROM (SELECT nullif(trim(COLUMNS(*), ' '), '') AS '\0' FROM card_statements)
    WHERE current_account_nbr IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY current_account_nbr, valid_from
        ORDER BY file_month DESC NULLS LAST, credit_limit DESC NULLS LAST, status DESC) = 1
), starts AS (
    SELECT * FROM cycles
    WINDOW in_time AS (PARTITION BY current_account_nbr ORDER BY valid_from)
    QUALIFY status IS DISTINCT FROM lag(status) OVER in_time OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER in_time
)
SELECT *, lead(valid_from) OVER (PARTITION BY current_account_nbr ORDER BY valid_from) AS valid_to FROM starts
