-- The merchant risk table of each run day from 1 to 16 July 2024, each computed on its own.
SELECT * FROM risk_by_merchant__2024_07_01
UNION ALL SELECT * FROM risk_by_merchant__2024_07_02
UNION ALL SELECT * FROM risk_by_merchant__2024_07_03
UNION ALL SELECT * FROM risk_by_merchant__2024_07_04
UNION ALL SELECT * FROM risk_by_merchant__2024_07_05
UNION ALL SELECT * FROM risk_by_merchant__2024_07_06
UNION ALL SELECT * FROM risk_by_merchant__2024_07_08
UNION ALL SELECT * FROM risk_by_merchant__2024_07_09
UNION ALL SELECT * FROM risk_by_merchant__2024_07_10
UNION ALL SELECT * FROM risk_by_merchant__2024_07_11
UNION ALL SELECT * FROM risk_by_merchant__2024_07_12
UNION ALL SELECT * FROM risk_by_merchant__2024_07_13
UNION ALL SELECT * FROM risk_by_merchant__2024_07_15
UNION ALL SELECT * FROM risk_by_merchant__2024_07_16
