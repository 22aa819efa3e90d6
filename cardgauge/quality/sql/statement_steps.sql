-- Each month of statements with the next.
SELECT file_month AS qa_month, lead(file_month) OVER (ORDER BY file_month) AS dev_month
FROM (SELECT DISTINCT file_month FROM card_statements)
QUALIFY dev_month IS NOT NULL
