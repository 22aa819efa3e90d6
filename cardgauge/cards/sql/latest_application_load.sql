-- The latest approved versions of each application.
WITH approved AS (
    SELECT nullif(trim(logical_application_key, ' '), '') AS logical_application_key, entered_date, credit_limit_amt
    FROM card_applications
    WHERE trim(final_decision_code, ' ') = 'A'
)
SELECT DISTINCT logical_application_key, 'A' AS final_decision_code, credit_limit_amt::DOUBLE AS credit_limit_amt
FROM approved
QUALIFY rank() OVER (PARTITION BY logical_application_key ORDER BY entered_date DESC NULLS LAST) = 1
