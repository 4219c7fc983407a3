SELECT field, json_type, declared_type IS NOT NULL AS known, count(*) AS messages,
       min(publish_time) AS first_published
FROM fields GROUP BY ALL
