-- Flagged names per threshold, against the names of disputed charges.
WITH names AS (
    SELECT DISTINCT merchant_name, gibberish_score,
        merchant_name IN (SELECT merchant_name FROM claim_transaction_load) AS disputed
    FROM merchant_gibberish_load
    WHERE merchant_name IS NOT NULL
)
SELECT threshold::INT AS threshold, count(merchant_name) AS flagged_names, count(*) FILTER (disputed) AS flagged_disputed,
    flagged_disputed / nullif(flagged_names, 0) AS flag_precision,
    flagged_disputed / (SELECT nullif(count(*), 0) FROM names WHERE disputed) AS flag_recall
FROM range(10, 101, 10) AS thresholds(threshold)
LEFT JOIN names ON gibberish_score > threshold
GROUP BY thresholds.threshold
