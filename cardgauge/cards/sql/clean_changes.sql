-- The maintenance events with outer spaces stripped and blanks as nulls.
SELECT nullif(trim(COLUMNS(* EXCLUDE (tran_dt, as_of_date)), ' '), '') AS '\0', tran_dt, as_of_date
FROM maintenance_events
