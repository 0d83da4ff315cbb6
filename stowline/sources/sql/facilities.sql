SELECT DISTINCT * FROM stored_facility
