-- needs: keyed_tenants
SELECT * EXCLUDE (batch) FROM keyed_tenants
