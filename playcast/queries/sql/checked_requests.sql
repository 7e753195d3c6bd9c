WITH parsed AS (
    SELECT *, try_cast(payload AS JSON) AS j FROM play_requests
),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(j ->> 'duration_ms', '-?\d+(\.0+)?')
            THEN try_cast(j ->> 'duration_ms' AS BIGINT) END AS duration_ms,
        regexp_extract(
            j ->> 'played_at',
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$',
            ['clock', 'zone']
        ) AS spelled,
        try_cast(spelled['clock'] || coalesce(nullif(spelled['zone'], ''), 'Z') AS TIMESTAMPTZ)
            AS played_at,
        CASE
            WHEN starts_with(lpad(j ->> 'release_date', 4, '0'), '0000') THEN NULL
            WHEN regexp_full_match((j -> 'release_date')::VARCHAR, '\d{1,4}|"\d{4}"')
                THEN make_date((j ->> 'release_date')::INTEGER, 1, 1)
            WHEN regexp_full_match(j ->> 'release_date', '\d{4}-\d\d-\d\d')
                THEN try_cast(j ->> 'release_date' AS DATE)
        END AS release_date,
        CASE WHEN regexp_full_match((j -> 'latitude')::VARCHAR, '-?\d[-+.\deE]*|"-?\d+(\.\d+)?"')
            THEN (j ->> 'latitude')::DOUBLE END AS latitude,
        CASE WHEN regexp_full_match((j -> 'longitude')::VARCHAR, '-?\d[-+.\deE]*|"-?\d+(\.\d+)?"')
            THEN (j ->> 'longitude')::DOUBLE END AS longitude
    FROM parsed
)
SELECT
    *,
    CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'payload' ELSE concat_ws(
        ',',
        if(json_type(j -> 'album_name') = 'VARCHAR', NULL, 'album_name'),
        if(json_type(j -> 'artist_name') = 'VARCHAR', NULL, 'artist_name'),
        if(duration_ms >= 0, NULL, 'duration_ms'),
        if(json_type(j -> 'id') = 'VARCHAR', NULL, 'id'),
        if((j ->> 'latitude') IS NULL OR abs(latitude) <= 90, NULL, 'latitude'),
        if((j ->> 'longitude') IS NULL OR abs(longitude) <= 180, NULL, 'longitude'),
        if(played_at IS NOT NULL, NULL, 'played_at'),
        if((j ->> 'release_date') IS NULL OR release_date IS NOT NULL, NULL, 'release_date'),
        if(json_type(j -> 'track_id') = 'VARCHAR', NULL, 'track_id'),
        if(json_type(j -> 'track_name') = 'VARCHAR', NULL, 'track_name')
    ) END AS bad_fields
FROM typed
