-- Periods of arrivals at Earth that are at most 24 hours apart.
WITH current_events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY datetime_event ORDER BY CAST(CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(process_date, '%Y-%m-%d') END AS DATE) DESC NULLS LAST, id DESC) AS rn FROM cme_loaded
  ) WHERE rn = 1
),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(datetime_event, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T([01]?[0-9]|2[0-3]):[0-5]?[0-9]Z') THEN try_strptime(datetime_event, '%Y-%m-%dT%H:%MZ') END AS ts
  FROM current_events
  WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(halfAngle) AND isfinite(speed) AND speed >= 1
),
arrivals AS (
  SELECT date_trunc('minute', ts + to_seconds(134617950 / CAST(speed AS DOUBLE))) AS arrival, speed FROM timed
  WHERE ts IS NOT NULL
    AND cos(radians(CAST(latitude AS DOUBLE))) * cos(radians(CAST(longitude AS DOUBLE))) >= cos(radians(CAST(halfAngle AS DOUBLE)))
),
marked AS (
  SELECT *, CASE WHEN arrival - lag(arrival) OVER (ORDER BY arrival) <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS starts FROM arrivals
),
numbered AS (SELECT *, sum(starts) OVER (ORDER BY arrival ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT min(arrival) AS first_arrival, max(arrival) AS last_arrival, count(*) AS n_events, max(speed) AS max_speed
FROM numbered GROUP BY period
