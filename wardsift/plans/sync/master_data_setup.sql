WITH offered (lookup_name, lookup_code, code_text, src_seq) AS (
    SELECT 'icu', logical_unit_id, logical_unit_name, src_seq
    FROM dim_logical_unit WHERE logical_unit_id IN (1, 46, 48, 49, 50, 51, 68, 69)
    UNION ALL
    SELECT if(parameter_id = 10480, 'general_consent', 'unit_consent'), text_id, code_text, src_seq
    FROM dim_parameters_text WHERE parameter_id IN (10480, 25583) AND text_id IS NOT NULL
    UNION ALL
    SELECT 'orstatus', *, 0
    FROM (VALUES (1, 'Geplante Aufnahme'), (2, 'Aufnahme'), (4, 'Anaesthesie'),
                 (6, 'Verfügbar'), (7, 'Geschlossen'))
),
loaded AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (PARTITION BY lookup_name, lookup_code ORDER BY src_seq DESC) = 1
)
SELECT lookup_name, lookup_code, loaded.code_text,
       if(mart_lookup.lookup_code IS NULL, 'added', 'replaced') AS outcome
FROM loaded LEFT JOIN mart_lookup USING (lookup_name, lookup_code)
UNION ALL
SELECT lookup_name, lookup_code, code_text, 'kept'
FROM mart_lookup ANTI JOIN loaded USING (lookup_name, lookup_code)
