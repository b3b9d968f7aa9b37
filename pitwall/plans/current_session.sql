-- Race control decides; laps only when there is no race-control row.
SELECT session_key, source FROM (
  (SELECT session_key, 'race_control' AS source, 0 AS prio FROM stored_control
   ORDER BY date DESC NULLS LAST, id DESC LIMIT 1)
  UNION ALL
  (SELECT session_key, 'driver_laps', 1 FROM stored_laps
   ORDER BY date_start DESC NULLS LAST, id DESC LIMIT 1)
) ORDER BY prio LIMIT 1
