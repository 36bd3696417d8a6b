-- The horizon, unchanged.
SELECT id, application_date, segment FROM horizon
