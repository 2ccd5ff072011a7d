-- uses: repair_timeline
WITH durations AS (
    SELECT channel, row_id,
           [epoch_us(work_end) - epoch_us(travel_start),
            epoch_us(work_end) - epoch_us(work_start),
            epoch_us(travel_end) - epoch_us(travel_start)] AS micros
    FROM repair_timeline
), printed AS (
    SELECT channel, row_id,
           [CAST(CAST(round_even(us / 600000, 0) AS BIGINT) * 0.01 AS VARCHAR) FOR us IN micros] AS minutes
    FROM durations
)
SELECT channel, row_id, minutes[1] AS service_min, minutes[2] AS work_min, minutes[3] AS travel_min
FROM printed
