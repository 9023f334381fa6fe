-- Each payload's trimmed fields, and the first reason not to load it.
WITH fields AS (
    SELECT seq, document,
        trimmed(document->>'serial_number') AS serial_number,
        trimmed(document->>'gage_type') AS gage_type,
        trimmed(document->>'manufacturer') AS manufacturer,
        trimmed(document->>'model_number') AS model_number,
        trimmed(document->>'graduation') AS graduation,
        trimmed(document->>'procedure') AS procedure,
        trimmed(document->>'procedure_number') AS procedure_number,
        trimmed(document->>'sn_gage_used_to_cal') AS sn_gage_used_to_cal,
        trimmed(document->>'$.checkpoints.A') AS checkpoint_a_value,
        trimmed(document->>'$.checkpoints.B') AS checkpoint_b_value,
        trimmed(document->>'$.checkpoints.C') AS checkpoint_c_value
    FROM payload_documents
), histories AS (
    SELECT seq, count_if(kept) AS kept, count_if(NOT kept) AS dropped,
        bool_or(kept AND json_type(event, ['$.readings.A', '$.readings.B', '$.readings.C'])
            IS DISTINCT FROM ['ARRAY', 'ARRAY', 'ARRAY']) AS lacks_list,
        bool_or(kept AND date_calibrated IS NULL) AS bad_date,
        bool_or(kept AND (length(calibrated_by) > 50 OR length(status) > 20)) AS long_event
    FROM payload_events
    GROUP BY seq
)
SELECT f.*,
    struct_pack(gage_type, manufacturer, model_number, graduation, procedure, procedure_number) AS attributes,
    if(document IS NULL, NULL, coalesce(kept, 0))::INT AS kept_events,
    if(document IS NULL, NULL, coalesce(dropped, 0))::INT AS dropped_events,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN kept_events = 0 THEN 'empty'
        WHEN serial_number IS NULL THEN 'no_serial'
        WHEN lacks_list OR list_has_all(json_keys(document, '$.checkpoints'), ['A', 'B', 'C']) IS NOT TRUE
            THEN 'missing_key'
        WHEN bad_date THEN 'bad_date'
        WHEN seq IN (SELECT seq FROM payload_readings WHERE kept AND value IS NULL) THEN 'bad_reading'
        WHEN long_event
            OR greatest(length(gage_type), length(manufacturer), length(model_number)) > 100
            OR greatest(length(serial_number), length(procedure), length(procedure_number)) > 50
            OR length(sn_gage_used_to_cal) > 50 OR length(graduation) > 20
            OR greatest(length(checkpoint_a_value), length(checkpoint_b_value), length(checkpoint_c_value)) > 20
            THEN 'too_long'
    END AS reason
FROM fields f LEFT JOIN histories USING (seq)
