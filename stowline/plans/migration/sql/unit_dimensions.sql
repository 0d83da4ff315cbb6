-- needs: decoded_units
SELECT line_no, unitwidth, unitlength, unitheight, malformed FROM decoded_units
