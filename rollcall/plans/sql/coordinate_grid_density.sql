SELECT cell_degrees,
       least(floor(coordinates_latitude / cell_degrees) * cell_degrees, 90 - cell_degrees)::INTEGER AS cell_south,
       least(floor(coordinates_longitude / cell_degrees) * cell_degrees, 180 - cell_degrees)::INTEGER AS cell_west,
       count(*) AS user_count, avg(dob_age) AS avg_age
FROM (SELECT *, unnest([1, 5, 30]) AS cell_degrees FROM user_detail)
WHERE abs(coordinates_latitude) <= 90 AND abs(coordinates_longitude) <= 180
GROUP BY ALL
