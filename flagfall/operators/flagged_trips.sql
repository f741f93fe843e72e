-- Clean trips with the toll-area flags of both ends.
WITH flags AS MATERIALIZED $crz_zone_flags
SELECT trip.*, pickup.crz_overlap_fraction,
       pickup.is_crz_zone AS pickup_is_crz_zone, dropoff.is_crz_zone AS dropoff_is_crz_zone
FROM $timed_trips AS trip
LEFT JOIN flags AS pickup ON pickup.pulocationid = trip.pulocationid
LEFT JOIN flags AS dropoff ON dropoff.pulocationid = trip.dolocationid
