-- needs: person_ids, contracts
SELECT person_id AS tenantid,
    arg_max(firstname, tenants.tenantid) FILTER (firstname <> '') AS firstname,
    arg_max(lastname, tenants.tenantid) FILTER (lastname <> '') AS lastname,
    arg_max(email, tenants.tenantid) FILTER (email <> '') AS email,
    arg_max(phone, tenants.tenantid) FILTER (phone <> '') AS phone,
    count(DISTINCT tenants.tenantid) AS merged_tenants,
    count(rentalcontractid) AS contracts,
    coalesce(sum(currentamountowed), 0)::DECIMAL(20, 2) AS total_owed
FROM tenants
JOIN person_ids USING (tenantid)
LEFT JOIN contracts USING (tenantid)
GROUP BY person_id
