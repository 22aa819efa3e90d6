-- The statistics of reconciling each month of statements with the next.
WITH differences AS (
    SELECT qa_month
    FROM (SELECT * FROM statement_versions JOIN statement_steps ON file_month = qa_month) AS qa
    FULL JOIN (SELECT * FROM statement_versions JOIN statement_steps ON file_month = dev_month) AS dev
        USING (qa_month, current_account_nbr)
    WHERE qa.compared IS DISTINCT FROM dev.compared
), repeated AS (
    SELECT file_month FROM card_statements GROUP BY file_month, current_account_nbr HAVING count(*) > 1
), counted AS (
    SELECT qa_month, dev_month,
        (SELECT count(*) FROM card_statements WHERE file_month = qa_month) AS qa_count,
        (SELECT count(*) FROM card_statements WHERE file_month = dev_month) AS dev_count,
        0::BIGINT AS schema_diff_count,
        (SELECT count(*) FROM repeated WHERE file_month = dev_month) AS duplicate_count,
        (SELECT count(*) FROM differences WHERE differences.qa_month = step.qa_month) AS disc_count
    FROM statement_steps AS step
)
SELECT *, qa_count = dev_count AND duplicate_count = 0 AND disc_count = 0 AS passed, $run_day AS run_day FROM counted
