-- Write-offs and claims of each holder of a written-off card.
WITH written_off AS (
    SELECT * FROM account_xref_load WHERE external_status = 'Z' AND customer_id IS NOT NULL
), losses AS (
    SELECT DISTINCT customer_id, current_account_nbr,
        CASE WHEN external_status_reason_code = '88' THEN 'fraud'
             WHEN external_status_reason_code IN ('33', '34', '67', '69', '89') THEN 'bankrupt'
             WHEN external_status_reason_code IN ('16', '17', '19', '30', '31', '32', '35', '40', '54', '55', '57', '58',
                 '59', '60', '61', '63', '64', '65', '66', '70', '80', '86', '90', '97', '98') THEN 'aged'
             ELSE 'other' END AS loss_class,
        (SELECT sum(DISTINCT writeoff_amt::DECIMAL(30, 6)) FROM latest_statement_load AS latest
         WHERE latest.current_account_nbr = written_off.current_account_nbr
           AND latest.external_status = 'Z' AND writeoff_amt > 0) AS amount
    FROM written_off
), loss_totals AS (
    SELECT customer_id,
        coalesce(sum(amount) FILTER (loss_class = 'aged'), 0)::DOUBLE AS cust_aged_loss_amt,
        coalesce(sum(amount) FILTER (loss_class = 'bankrupt'), 0)::DOUBLE AS cust_bankrupt_loss_amt,
        coalesce(sum(amount) FILTER (loss_class = 'fraud'), 0)::DOUBLE AS cust_fraud_loss_amt,
        coalesce(sum(amount) FILTER (loss_class = 'other'), 0)::DOUBLE AS cust_other_loss_amt,
        coalesce(sum(amount), 0)::DOUBLE AS cust_total_loss_amt,
        count(*) FILTER (loss_class = 'aged') AS cust_aged_loss_cnt,
        count(*) FILTER (loss_class = 'bankrupt') AS cust_bankrupt_loss_cnt,
        count(*) FILTER (loss_class = 'fraud') AS cust_fraud_loss_cnt,
        count(*) FILTER (loss_class = 'other') AS cust_other_loss_cnt,
        count(*) AS cust_total_loss_cnt
    FROM losses
    GROUP BY ALL
), claims AS (
    SELECT written_off.customer_id, case_id, loss_type_cd,
        count(DISTINCT claim.card_token) OVER (PARTITION BY written_off.customer_id, reported_date) AS tokens_that_day
    FROM written_off
    LEFT JOIN claim_case_load AS claim ON claim.card_token = written_off.card_token AND reported_date < $run_day
), claim_totals AS (
    SELECT customer_id,
        count(DISTINCT case_id) FILTER (loss_type_cd IN ('00', '01')) AS cust_lost_stolen_claims,
        count(DISTINCT case_id) FILTER (loss_type_cd IN ('02', '04', '05')) AS cust_other_claims,
        count(DISTINCT case_id) FILTER (loss_type_cd = '06') AS cust_cnp_claims,
        count(DISTINCT case_id) FILTER (loss_type_cd = '03') AS cust_tnf_claims,
        count(DISTINCT case_id) FILTER (loss_type_cd != '03') AS cust_non_tnf_claims,
        (max(tokens_that_day) > 1)::INT AS cust_same_day_flag
    FROM claims
    GROUP BY ALL
)
SELECT *, $run_day AS as_of_date FROM loss_totals JOIN claim_totals USING (customer_id)
