-- DuckDB's levenshtein counts bytes, so one edit is spelled out here in code points.
WITH persons AS (
    SELECT * FROM user_detail WHERE trim(email, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY lower(trim(email, ' ')) ORDER BY id) = 1
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, a.name_last AS x, b.name_last AS y
    FROM persons a JOIN persons b USING (location_country, location_city, name_first, dob_age)
    WHERE a.id < b.id
), shortened AS (
    SELECT *, substr(x, 1, i) || substr(x, i + 2) AS x_less, substr(y, 1, i) || substr(y, i + 2) AS y_less
    FROM (SELECT *, unnest(range(length(x) + 1)) AS i FROM pairs)
)
SELECT DISTINCT id_a, id_b, (x <> y)::INTEGER AS edit_count
FROM shortened
WHERE x_less = y_less OR x_less = y OR x = y_less
