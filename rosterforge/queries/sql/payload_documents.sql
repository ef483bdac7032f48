-- Each payload with its JSON object, or null if it holds none.
SELECT *, if(json_type(try_cast(raw_payload_json AS json)) = 'OBJECT', raw_payload_json, NULL) AS document
FROM raw_staging_payload
