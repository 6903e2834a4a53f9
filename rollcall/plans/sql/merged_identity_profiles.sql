WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY filled DESC, id) AS place
    FROM (SELECT *, list_count([UNPACK(COLUMNS(* EXCLUDE (login_password))::VARCHAR)]) AS filled FROM user_detail)
    JOIN clustered_rows USING (id)
)
SELECT cluster_id, cluster_size,
       arg_min(gender, place) AS gender,
       arg_min_null(COLUMNS('^name_'), place) FILTER (coalesce(name_title, name_first, name_last) IS NOT NULL),
       arg_min_null(COLUMNS('^location_'), place) FILTER (
           coalesce(location_street_number::VARCHAR, location_street_name, location_city, location_country) IS NOT NULL
       ),
       arg_min(COLUMNS(['dob_age', 'email', 'login_username', 'phone']), place),
       arg_min_null(COLUMNS('^registered_'), place) FILTER (registered_date IS NOT NULL OR registered_age IS NOT NULL),
       arg_min_null(COLUMNS('^coordinates_'), place) FILTER (
           coalesce(coordinates_latitude, coordinates_longitude) IS NOT NULL
       )
FROM ranked
GROUP BY cluster_id, cluster_size
