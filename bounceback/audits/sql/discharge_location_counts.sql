SELECT discharge_location, count(*) AS n FROM admissions GROUP BY ALL
