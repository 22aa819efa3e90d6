-- Repeated card numbers in the account dimension, with the columns that vary.
WITH repeated AS (
    SELECT current_account_nbr, count(*) AS dup_count FROM card_accounts GROUP BY ALL HAVING dup_count > 1
), disagreeing AS (
    SELECT current_account_nbr AS card, column_name, list_sort(list(DISTINCT cell)) AS distinct_values
    FROM (UNPIVOT card_accounts ON COLUMNS(* EXCLUDE (current_account_nbr)) INTO NAME column_name VALUE cell)
    GROUP BY ALL
    HAVING count(DISTINCT cell) > 1
)
SELECT current_account_nbr, column_name, dup_count, distinct_values
FROM repeated
LEFT JOIN disagreeing ON card IS NOT DISTINCT FROM current_account_nbr
