WITH files AS (
    SELECT
        path,
        try_cast(body AS JSON) AS content,
        coalesce(json_type(content) = 'ARRAY', false) AS readable,
        if(readable, content -> '$[*]', [content]) AS records
    FROM raw_weather_files
),
typed AS (
    SELECT
        path,
        CASE WHEN readable THEN place - 1 END AS position,
        [
            nullif(try_cast((j -> name)::VARCHAR AS DOUBLE), 'NaN'::DOUBLE)
            FOR name IN [
                'lat_bucket', 'lon_bucket', 'hour', 'temperature_f', 'apparent_temp_f',
                'precipitation_in', 'weather_code', 'wind_speed_mph'
            ]
        ] AS numbers,
        numbers[1] AS lat_bucket,
        numbers[2] AS lon_bucket,
        CASE WHEN regexp_full_match(j ->> 'date', '\d{4}-\d\d-\d\d')
            THEN try_cast(j ->> 'date' AS DATE) END AS date,
        CASE WHEN numbers[3] % 1 = 0 THEN numbers[3]::BIGINT END AS hour,
        CASE WHEN json_type(j -> 'time') = 'VARCHAR' THEN j ->> 'time' END AS time,
        numbers[4] AS temperature_f,
        numbers[5] AS apparent_temp_f,
        numbers[6] AS precipitation_in,
        CASE WHEN numbers[7] % 1 = 0 THEN numbers[7]::BIGINT END AS weather_code,
        numbers[8] AS wind_speed_mph,
        CASE
            WHEN NOT readable THEN 'unreadable body'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not an object'
        END AS flaw
    FROM (SELECT *, unnest(records) AS j, generate_subscripts(records, 1) AS place FROM files)
)
SELECT
    * EXCLUDE (numbers, flaw),
    coalesce(flaw, 'lacks ' || nullif(concat_ws(
        ',',
        if(lat_bucket IS NULL, 'lat_bucket', NULL),
        if(lon_bucket IS NULL, 'lon_bucket', NULL),
        if(date IS NULL, 'date', NULL),
        if(hour IS NULL, 'hour', NULL)
    ), '')) AS reason
FROM typed
