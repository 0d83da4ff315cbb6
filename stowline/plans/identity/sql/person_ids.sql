-- Each tenant with the lowest key that it reaches over shared phones and emails.
-- needs: white_space, tenants
WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT tenantid, 'phone' AS channel, phone AS value FROM tenants
        UNION ALL
        SELECT tenantid, 'email', lower(trim(email, (FROM white_space))) FROM tenants
    )
    WHERE value <> ''
    QUALIFY count(*) OVER (PARTITION BY channel, value) <= 20
), links AS (
    SELECT a.tenantid AS here, b.tenantid AS there FROM contacts AS a JOIN contacts AS b USING (channel, value)
), reached(tenantid, other) AS (
    SELECT tenantid, tenantid FROM tenants
    UNION
    SELECT tenantid, there FROM reached JOIN links ON here = other
)
SELECT tenantid, min(other) AS person_id FROM reached GROUP BY tenantid
