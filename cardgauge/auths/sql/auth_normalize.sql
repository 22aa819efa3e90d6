-- Each authorisation once, cleaned, dated and classified.
WITH cleaned AS (
    SELECT
        nullif(trim(COLUMNS(* EXCLUDE (tran_amount, total_pay_amt, vaa_score, r3_score, ems_score, as_of_date)), ' '), '')
            AS '\0',
        tran_amount, total_pay_amt, vaa_score, r3_score, ems_score, as_of_date
    FROM card_auths
), padded AS (
    SELECT * REPLACE (if(length(entry_mode) = 1, '0' || entry_mode, entry_mode) AS entry_mode) FROM cleaned
), first_loads AS (
    SELECT * EXCLUDE (as_of_date), min(as_of_date) AS as_of_date FROM padded GROUP BY ALL
), dated AS (
    SELECT *, '20' || date_yy || '-' || date_mm || '-' || date_dd AS day_text,
        time_hh || ':' || time_mm || ':' || time_ss AS time_text
    FROM first_loads
)
SELECT
    card_token,
    if(day_text SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(day_text AS DATE), NULL) AS tran_date,
    if(time_text SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d', tran_date + try_cast(time_text AS TIME), NULL) AS tran_ts,
    CASE WHEN trancode IN ('MA', 'CA', 'AP') THEN 'approved'
         WHEN trancode IN ('MD', 'CD', 'DP') THEN 'declined'
         WHEN trancode = 'AS' THEN 'inquiry' ELSE 'other' END AS outcome,
    trancode, tran_amount, total_pay_amt, merchant_id, merchant_name, mcc, country_cd, entry_mode, special_cond,
    ecom_ind, ucaf_cd, aav_ctrl, card_tier, cvv2_outcome, avs_outcome, vaa_score, r3_score, ems_score, strategy,
    as_of_date
FROM dated
