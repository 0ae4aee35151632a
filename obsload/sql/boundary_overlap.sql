-- Event-time texts stored under two or more batch keys.
SELECT datetime_event, count(DISTINCT process_date) AS n_batches, min(process_date) AS first_batch, max(process_date) AS last_batch
FROM cme_loaded WHERE process_date IS NOT NULL
GROUP BY datetime_event HAVING count(DISTINCT process_date) >= 2
