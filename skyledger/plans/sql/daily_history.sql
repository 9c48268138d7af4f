-- One version of a date's means for each day on which readings of that date arrived.
WITH rows AS (
  SELECT *, CAST(ingested_at AS DATE) AS arrived FROM ({deduped})
), versions AS (
  SELECT local_date, arrived, lead(arrived) OVER (PARTITION BY local_date ORDER BY arrived) AS next
  FROM (SELECT DISTINCT local_date, arrived FROM rows)
)
SELECT v.local_date AS formatted_date, v.arrived AS valid_from, v.next AS valid_to, count(*) AS reading_count, {means}
FROM versions v JOIN rows r ON r.local_date = v.local_date AND r.arrived <= v.arrived
GROUP BY v.local_date, v.arrived, v.next
