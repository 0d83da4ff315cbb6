-- needs: tenants=tenant_table, person_ids
SELECT *, count(*) OVER (PARTITION BY person_id) AS person_size FROM person_ids
