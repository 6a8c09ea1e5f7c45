-- Views whose event time lies over an hour behind the latest view with a smaller event_id.
WITH v AS (SELECT DISTINCT event_id, event_time FROM view_events WHERE event_time IS NOT NULL),
m AS (
  SELECT event_id, event_time,
         max(event_time) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM v
)
SELECT event_id, event_time,
       floor((epoch_us(prior) - epoch_us(event_time)) / 1000000)::BIGINT AS lateness_seconds
FROM m WHERE epoch_us(prior) - epoch_us(event_time) > 3600000000
