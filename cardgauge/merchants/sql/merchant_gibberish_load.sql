-- The gibberish score of each merchant name on each card of the last 90 days.
WITH used AS (
    SELECT DISTINCT nullif(trim(card_token, ' '), '') AS card_token, nullif(trim(merchant_name, ' '), '') AS merchant_name
    FROM card_auths
    WHERE $run_day - as_of_date BETWEEN 1 AND 90
), reduced AS (
    SELECT DISTINCT merchant_name, lower(regexp_replace(merchant_name, '[^A-Za-z ]', '', 'g')) AS letters FROM used
), rated AS (
    SELECT merchant_name, exp(avg(log_prob)) AS mean_probability
    FROM (SELECT merchant_name, substr(letters, unnest(range(1, length(letters))), 2) AS pair FROM reduced)
    JOIN gibberish_model_train ON pair = first_char || second_char
    GROUP BY ALL
)
SELECT card_token, merchant_name, coalesce(mean_probability, 1) AS plausibility,
    1 / (0.001 + plausibility) AS gibberish_score, gibberish_score > 50 AS gibberish_flag
FROM used
LEFT JOIN rated USING (merchant_name)
