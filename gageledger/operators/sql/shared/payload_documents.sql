-- Each payload once, as JSON; null unless every known field has its type.
SELECT seq, if(
    json_type(doc) = 'OBJECT' AND NOT EXISTS (
        SELECT 1 FROM json_tree(doc) node
        WHERE node.type <> 'NULL' AND node.type <> CASE
            WHEN fullkey SIMILAR TO '\$\.(checkpoints|history\[\d+\](\.readings)?)' THEN 'OBJECT'
            WHEN fullkey SIMILAR TO '\$\.history(\[\d+\]\.readings\.[ABC])?' THEN 'ARRAY'
            WHEN fullkey SIMILAR TO '\$\.history\[\d+\]\.(date|by|status|notes|readings\.[ABC]\[\d+\])' THEN 'VARCHAR'
            WHEN fullkey SIMILAR TO '\$\.(serial_number|gage_type|manufacturer|model_number|graduation)' THEN 'VARCHAR'
            WHEN fullkey SIMILAR TO '\$\.(procedure(_number)?|sn_gage_used_to_cal|checkpoints\.[ABC])' THEN 'VARCHAR'
        END
    ), doc, NULL) AS document
FROM (SELECT DISTINCT seq, if(json_valid(body), body, NULL)::JSON AS doc FROM payloads)
