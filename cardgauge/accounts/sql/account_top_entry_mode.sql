-- The leading entry modes by spend, and their shifts between windows.
SELECT orig_account_nbr,
    max(codes) FILTER (field = 'entry' AND days = 1) AS top_entry_1d,
    max(codes) FILTER (field = 'entry' AND days = 7) AS top_entry_7d,
    max(codes) FILTER (field = 'entry' AND days = 30) AS top_entry_30d,
    max(codes) FILTER (field = 'entry' AND days = 60) AS top_entry_60d,
    max(codes) FILTER (field = 'entry' AND days = 90) AS top_entry_90d,
    max(per_day) FILTER (field = 'entry' AND days = 1) AS top_entry_amt_per_day_1d,
    max(per_day) FILTER (field = 'entry' AND days = 7) AS top_entry_amt_per_day_7d,
    max(per_day) FILTER (field = 'entry' AND days = 30) AS top_entry_amt_per_day_30d,
    max(per_day) FILTER (field = 'entry' AND days = 60) AS top_entry_amt_per_day_60d,
    max(per_day) FILTER (field = 'entry' AND days = 90) AS top_entry_amt_per_day_90d,
    top_entry_1d != top_entry_7d AS entry_shift_7d,
    top_entry_7d != top_entry_30d AS entry_shift_30d,
    top_entry_7d != top_entry_60d AS entry_shift_60d,
    top_entry_7d != top_entry_90d AS entry_shift_90d
FROM leading_codes
GROUP BY orig_account_nbr
