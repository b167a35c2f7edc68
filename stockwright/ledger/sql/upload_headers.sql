SELECT upload_id, generate_subscripts(headers, 1) AS place,
       regexp_replace(unnest(headers), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS header
FROM forecast_uploads
