SELECT unnest(['AIDS', 'CHF', 'CHRNLUNG', 'DM', 'DMCX', 'HTN_C', 'METS', 'RENLFAIL', 'TUMOR']) AS category
