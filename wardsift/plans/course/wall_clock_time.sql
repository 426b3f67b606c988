SELECT src_seq,
       CASE WHEN regexp_full_match(location_from_time,
               '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})? [+-]\d\d:\d\d')
            THEN try_cast(location_from_time[:-8][:26] AS TIMESTAMP) END AS wall_time,
       CASE WHEN wall_time IS NOT NULL THEN if(location_from_time[-6] = '-', -1, 1)
            * (location_from_time[-5:-4]::INT * 60 + location_from_time[-2:]::INT)
       END AS offset_minutes,
       strftime(wall_time, '%Y-%m-%d') AS iso_day, strftime(wall_time, '%d.%m.%Y') AS display_day
FROM dim_patient
