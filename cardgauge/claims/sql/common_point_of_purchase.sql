-- Merchants whose visitors were unusually often reported for fraud elsewhere.
WITH visits AS (
    SELECT card_token, merchant_id,
        EXISTS (
            SELECT 1 FROM claim_case_load AS claim
            WHERE claim.card_token = visit.card_token AND reported_date < $run_day
              AND reported_date - visit.tran_date BETWEEN 1 AND 60
        ) AND NOT EXISTS (
            SELECT 1 FROM claim_transaction_load AS charge
            WHERE charge.card_token = visit.card_token AND charge.merchant_id = visit.merchant_id
        ) AS is_hit
    FROM auth_normalize AS visit
    WHERE outcome = 'approved' AND card_token IS NOT NULL AND merchant_id IS NOT NULL
      AND as_of_date < $run_day AND $run_day - tran_date BETWEEN 1 AND 90
), merchants AS (
    SELECT merchant_id, count(DISTINCT card_token) AS card_cnt, count(DISTINCT card_token) FILTER (is_hit) AS hit_cnt
    FROM visits
    GROUP BY ALL
)
SELECT *, hit_cnt / card_cnt AS hit_rate, hit_rate / (sum(hit_cnt) OVER () / sum(card_cnt) OVER ()) AS lift
FROM merchants
QUALIFY hit_cnt >= 3
