-- Regional holiday dates that are not national.
WITH national AS (SELECT DISTINCT holiday_date FROM holidays WHERE region IS NULL),
regional AS (SELECT DISTINCT holiday_date FROM holidays WHERE upper(trim(region)) IN ('AS', 'CG', 'KA', 'GJ', 'BR', 'RJ', 'OD', 'TN', 'AP', 'WB', 'KL', 'HR', 'MH', 'MP', 'UP', 'UK', 'TN')),
regional_only AS (SELECT holiday_date FROM regional EXCEPT SELECT holiday_date FROM national)
SELECT holiday_date FROM regional_only
