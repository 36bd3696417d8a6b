-- Clean rows of KARNATAKA in segment 1.
WITH {clean_history}
SELECT * FROM clean WHERE state = 'KARNATAKA' AND segment = 1
