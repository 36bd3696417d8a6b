-- The clean history: valid rows, normalised, one current row per unit-day.
WITH {clean_history}
SELECT * FROM clean
