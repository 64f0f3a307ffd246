SELECT evidence FROM evidence_catalog WHERE data_type = 'B'
