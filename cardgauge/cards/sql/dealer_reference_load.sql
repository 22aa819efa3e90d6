-- The latest client, dealer name, product and country of each selling hierarchy.
WITH applications AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (entered_date, credit_limit_amt, load_ts)), ' '), '') AS '\0', load_ts
    FROM card_applications
), approved AS (
    SELECT * FROM applications
    WHERE portfolio IN ('P3', 'P4') AND final_decision_code = 'A'
    QUALIFY rank() OVER (PARTITION BY logical_application_key ORDER BY load_ts DESC NULLS LAST) = 1
), described AS (
    SELECT DISTINCT sys, prin, agent, bin AS iso, dealer, branch AS cost_center, dealer_name,
        approved.client_id AS app_client_id, account.client_id AS dw_client_id, country_code, prod_code
    FROM clean_accounts AS account
    LEFT JOIN approved USING (logical_application_key)
    WHERE account.portfolio IN ('P3', 'P4') AND (logical_application_key || sys || prin || agent) IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY sys, prin, agent, bin, dealer, branch ORDER BY load_ts DESC NULLS LAST) = 1
), with_products AS (
    SELECT * FROM described
    QUALIFY app_client_id IS NULL OR prod_code IS NOT NULL OR 1 = count(*) OVER (
        PARTITION BY sys, prin, agent, iso, dealer, cost_center, dealer_name, app_client_id, dw_client_id)
)
SELECT * FROM with_products
QUALIFY app_client_id IS NULL OR country_code IS NOT NULL OR 1 = count(*) OVER (
    PARTITION BY sys, prin, agent, iso, dealer, cost_center, dealer_name, app_client_id, dw_client_id, prod_code)
