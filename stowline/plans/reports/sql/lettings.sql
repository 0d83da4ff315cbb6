-- The contracts that cover any time, with an endless one ending at infinity.
-- needs: contracts
SELECT *, coalesce(enddate, 'infinity') AS until FROM contracts WHERE until > startdate
