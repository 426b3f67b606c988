WITH RECURSIVE runs (run_at) AS (
    FROM generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)
),
cohorts AS (
    SELECT run_at, patient_id FROM runs JOIN dim_patient ON loaded_at <= run_at
    WHERE addmission_date >= TIMESTAMP '2026-05-01'
    INTERSECT
    SELECT run_at, patient_id FROM runs JOIN dim_patient ON loaded_at <= run_at
    WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    INTERSECT
    SELECT run_at, patient_id FROM runs JOIN fact_signal ON loaded_at <= run_at
    WHERE parameter_id = 25671 AND text_id = 1
),
visible AS (
    SELECT run_at, patient_id, time_stamp FROM cohorts JOIN fact_signal USING (patient_id)
    WHERE parameter_id = 13736 AND loaded_at <= run_at
),
states (run_at, cutoff, last_synced_at) AS (
    SELECT TIMESTAMP '2026-05-01', NULL::TIMESTAMP, NULL::TIMESTAMP
    UNION ALL
    SELECT s.run_at, s.cutoff,
           if(EXISTS (FROM cohorts c WHERE c.run_at = s.run_at),
              coalesce((SELECT max(time_stamp) FROM visible v
                        WHERE v.run_at = s.run_at AND (s.cutoff IS NULL OR time_stamp > s.cutoff)),
                       s.run_at),
              s.last_synced_at)
    FROM (SELECT run_at + INTERVAL 1 MONTH AS run_at, last_synced_at,
                 date_trunc('second', last_synced_at - INTERVAL 10 MINUTE) AS cutoff
          FROM states WHERE states.run_at < TIMESTAMP '2027-01-01') s
),
fetched AS (
    SELECT run_at, row_number() OVER (
        PARTITION BY patient_id, date_trunc('second', time_stamp) ORDER BY run_at) AS sighting
    FROM visible JOIN states USING (run_at) WHERE cutoff IS NULL OR time_stamp > cutoff
)
SELECT run_at, (SELECT count(*) FROM cohorts c WHERE c.run_at = runs.run_at) AS cohort_size,
       count(sighting) AS fetched, count(*) FILTER (sighting = 1) AS inserted, last_synced_at
FROM runs JOIN states USING (run_at) LEFT JOIN fetched USING (run_at)
GROUP BY run_at, last_synced_at
