-- Typed feed rows as JSON messages, one topic per feed; times as millisecond Z text.
SELECT 'f1-position' AS topic, seq,
       json_object('session_key', session_key, 'driver_number', driver_number,
                   'date', strftime(date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), 'position', position)::VARCHAR AS value
FROM (SELECT DISTINCT * FROM position_feed)
UNION ALL
SELECT 'f1-drivers', seq,
       json_object('session_key', session_key, 'driver_number', driver_number,
                   'name_acronym', name_acronym, 'team_name', team_name,
                   'team_colour', team_colour)::VARCHAR
FROM (SELECT DISTINCT * FROM driver_feed)
UNION ALL
SELECT 'f1-race_control', seq,
       json_object('session_key', session_key, 'date', strftime(date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'),
                   'category', category, 'flag', flag, 'message', message)::VARCHAR
FROM (SELECT DISTINCT * FROM control_feed)
UNION ALL
SELECT 'f1-laps', seq,
       json_object('session_key', session_key,
                   'date_start', strftime(date_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'),
                   'driver_number', driver_number,
                   'lap_duration', CASE WHEN isnan(lap_duration) THEN to_json('NaN') ELSE to_json(lap_duration) END,
                   'lap_number', lap_number, 'st_speed', st_speed)::VARCHAR
FROM (SELECT DISTINCT * FROM lap_feed)
