-- Every authorisation first loaded before the run day, found in one pass over the whole feed.
SELECT * FROM auth_normalize WHERE as_of_date < $run_day
