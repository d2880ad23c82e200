SELECT *
FROM (
    VALUES (50852, 'hba1c'), (50931, 'glucose'), (52569, 'glucose'), (50912, 'creatinine'), (52546, 'creatinine')
) AS items (itemid, analyte)
