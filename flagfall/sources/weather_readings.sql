-- One row per hour of each usable weather response.
WITH documents AS (
    SELECT response_id, fetched_at, json_extract(if(json_valid(response_json), response_json, NULL), 'hourly') AS hourly
    FROM weather_responses
), arrays AS (
    SELECT response_id, fetched_at,
           unnest(json_transform(
               hourly,
               '{"time":["VARCHAR"],"temperature_2m":["DOUBLE"],"precipitation":["DOUBLE"],"snowfall":["DOUBLE"]}'
           ))
    FROM documents
), entries AS (
    SELECT response_id, fetched_at, unnest(range(len("time"))) AS position, unnest("time") AS clock,
           unnest(temperature_2m) AS temperature_2m, unnest(precipitation) AS precipitation,
           unnest(snowfall) AS snowfall
    FROM arrays
)
SELECT try_strptime(clock, '%Y-%m-%dT%H:%M') AS weather_datetime, * EXCLUDE (clock)
FROM entries
WHERE position IS NOT NULL
