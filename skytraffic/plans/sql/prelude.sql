-- Shared building blocks of the reference queries (DuckDB dialect), over the
-- landed tables registered as views under their own names.
WITH flights AS (
  SELECT * FROM flight_positions
  QUALIFY row_number() OVER (PARTITION BY flight_id
                             ORDER BY reported_at DESC, ingested_at DESC, poll_id DESC) = 1
), geo AS (
  SELECT continent,
         CASE country
           WHEN 'US' THEN 'United States'
           WHEN 'Korea, South' THEN 'South Korea'
           WHEN 'Russian Federation' THEN 'Russia'
           WHEN 'CZ' THEN 'Czechia'
           WHEN 'Bosnia and Herzegovina' THEN 'Bosnia And Herzegovina'
           WHEN 'Congo, Democratic Republic of' THEN 'Democratic Republic Of The Congo'
           WHEN 'Antigua and Barbuda' THEN 'Antigua And Barbuda'
           WHEN 'Trinidad and Tobago' THEN 'Trinidad And Tobago'
           WHEN 'Ivory Coast' THEN 'Cote D''ivoire (Ivory Coast)'
           WHEN 'Burkina' THEN 'Burkina Faso'
           ELSE country END AS country
  FROM country_continent
  UNION ALL
  SELECT * FROM (VALUES
    ('Asia', 'Hong Kong'), ('Asia', 'Taiwan'), ('Asia', 'Macao'),
    ('North America', 'Puerto Rico'), ('North America', 'Martinique'),
    ('North America', 'Guadeloupe'), ('North America', 'Turks And Caicos Islands'),
    ('North America', 'Saint Vincent And The Grenadines'), ('North America', 'Bermuda'),
    ('North America', 'Greenland'),
    ('Oceania', 'Guam'), ('Oceania', 'New Caledonia'),
    ('Oceania', 'Northern Mariana Islands'), ('Oceania', 'French Polynesia'),
    ('Africa', 'Reunion'), ('Africa', 'Mayotte'),
    ('South America', 'Curacao'), ('South America', 'Aruba'), ('South America', 'French Guiana')
  ) AS t(continent, country)
), airports_num AS (
  SELECT name, iata, icao, country,
         CASE WHEN regexp_full_match(lat, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(lat) AS DOUBLE) END AS lat_v,
         CASE WHEN regexp_full_match(lon, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(lon) AS DOUBLE) END AS lon_v,
         CASE WHEN regexp_full_match(alt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(alt) AS DOUBLE) END AS alt_v
  FROM airports
), airports_t AS (
  SELECT name, iata, icao,
         CASE WHEN lat_v BETWEEN -90 AND 90 THEN lat_v END AS lat,
         CASE WHEN lon_v BETWEEN -180 AND 180 THEN lon_v END AS lon,
         country,
         CASE WHEN isfinite(alt_v) THEN alt_v END AS alt
  FROM airports_num
), dim AS (
  SELECT a.name, a.iata, a.icao, a.lat, a.lon, a.country, a.alt, g.continent
  FROM airports_t a LEFT JOIN geo g ON a.country = g.country
), airlines_t AS (
  SELECT Name AS name, Code AS code, ICAO AS icao FROM airlines
), registry_t AS (
  SELECT airline_id, ICAO AS icao, Country AS country, Active AS active
  FROM airline_registry WHERE ICAO IS NOT NULL AND ICAO <> 'N/A'
), obs AS (
  SELECT * FROM flight_positions
  QUALIFY row_number() OVER (PARTITION BY flight_id, poll_id ORDER BY ingested_at) = 1
), latest_d AS (
  SELECT * FROM flight_details
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY fetched_at DESC) = 1
), continents AS (
  SELECT * FROM (VALUES ('Europe'), ('Asia'), ('North America'), ('South America'),
                        ('Africa'), ('Oceania')) AS t(continent)
)
