WITH RECURSIVE visits AS (
    SELECT vehicle_id, (floor(latitude * 100) * 10000 + floor(longitude * 100))::BIGINT AS cell
    FROM readings
    WHERE charging_status AND latitude BETWEEN 8 AND 28 AND longitude BETWEEN 72 AND 88
),
cells AS (SELECT cell, count(*) AS readings FROM visits GROUP BY cell),
around AS (
    SELECT cell, cell + unnest([-10001, -10000, -9999, -1, 1, 9999, 10000, 10001]) AS neighbour
    FROM cells
),
reach AS (
    SELECT cell, cell AS origin FROM cells
    UNION
    SELECT a.cell, r.origin FROM reach r JOIN around a ON a.neighbour = r.cell AND r.origin < a.cell
),
members AS (SELECT cell, min(origin) AS area_id FROM reach GROUP BY cell),
areas AS (
    SELECT area_id, count(DISTINCT cell) AS area_cells, count(DISTINCT vehicle_id) AS area_vehicles
    FROM members JOIN visits USING (cell) GROUP BY area_id
)
SELECT (cell // 10000)::INT AS cell_y, (cell % 10000)::INT AS cell_x, readings, areas.*
FROM cells JOIN members USING (cell) JOIN areas USING (area_id)
