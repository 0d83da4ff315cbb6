-- needs: readable_rentals
SELECT batch, row_number() OVER (PARTITION BY batch ORDER BY min(line_no)) AS tenantid,
    firstname, lastname, email, clean_phone AS phone
FROM readable_rentals
GROUP BY batch, firstname, lastname, email, clean_phone
