-- needs: readable_rentals
SELECT min(line_no) AS first_line_no, firstname, lastname, email, count(DISTINCT [clean_phone]) AS phones,
    count(rent_start_date) AS dated_lines, dated_lines * (phones - 1) AS surplus_matches
FROM readable_rentals
GROUP BY firstname, lastname, email
HAVING phones > 1
