SELECT *,
       contains(lower(drug), 'insulin') AS names_insulin,
       names_insulin AND NOT contains(lower(drug), 'hyperkalemia') AS is_insulin,
       contains(lower(drug), 'metformin') AS is_metformin,
       contains(lower(drug), 'glipizide') OR contains(lower(drug), 'glyburide')
           OR contains(lower(drug), 'glimepiride') AS is_sulfonylurea
FROM prescriptions
