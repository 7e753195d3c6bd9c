SELECT * RENAME (date AS weather_date) FROM bronze_weather
