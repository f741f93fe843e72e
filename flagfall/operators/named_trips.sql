-- Clean trips with the borough and name of their pickup zone.
SELECT trip.*, borough AS pickup_borough, zone_name AS pickup_zone_name
FROM $timed_trips AS trip
LEFT JOIN zone_lookup ON locationid = pulocationid
