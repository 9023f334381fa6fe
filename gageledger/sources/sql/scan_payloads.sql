SELECT seq, document IS NULL AS malformed, document->>'serial_number' AS serial_number,
    document->>'gage_type' AS gage_type, document->>'manufacturer' AS manufacturer,
    document->>'model_number' AS model_number, document->>'graduation' AS graduation,
    document->>'procedure' AS procedure, document->>'procedure_number' AS procedure_number,
    document->>'sn_gage_used_to_cal' AS sn_gage_used_to_cal, document->>'$.checkpoints.A' AS checkpoint_a_value,
    document->>'$.checkpoints.B' AS checkpoint_b_value, document->>'$.checkpoints.C' AS checkpoint_c_value,
    json_array_length(document->>'history')::INT AS events
FROM payloads JOIN payload_documents USING (seq)
