-- Merging the later delivery ends as ingesting everything at once.
WITH {clean_history}
SELECT * FROM clean
