-- The statistics of reconciling the statements of May and June 2024.
SELECT
    (SELECT count(*) FROM card_statements WHERE file_month = '2024-05') AS qa_count,
    (SELECT count(*) FROM card_statements WHERE file_month = '2024-06') AS dev_count,
    0::BIGINT AS schema_diff_count,
    (SELECT count(*) FROM (
        SELECT 1 FROM card_statements WHERE file_month = '2024-06' GROUP BY current_account_nbr HAVING count(*) > 1
    )) AS duplicate_count,
    (SELECT count(*) FROM recon_value_diff) AS disc_count
