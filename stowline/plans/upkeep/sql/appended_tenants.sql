-- needs: tenants, accepted_rentals
SELECT *, false AS is_new FROM tenants
UNION ALL
SELECT (SELECT coalesce(max(tenantid), 0) FROM tenants) + row_number() OVER (ORDER BY min(line_no)),
    firstname, lastname, email, clean_phone, true
FROM accepted_rentals AS r
ANTI JOIN tenants AS t
    ON [t.firstname, t.lastname, t.email, t.phone]
        IS NOT DISTINCT FROM [r.firstname, r.lastname, r.email, r.clean_phone]
GROUP BY firstname, lastname, email, clean_phone
