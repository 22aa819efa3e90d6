-- Yesterday's leading countries by spend.
SELECT orig_account_nbr,
    max(codes) FILTER (field = 'country' AND days = 1) AS top_country_1d,
    max(per_day) FILTER (field = 'country' AND days = 1) AS top_country_amt_1d
FROM leading_codes
GROUP BY ALL
