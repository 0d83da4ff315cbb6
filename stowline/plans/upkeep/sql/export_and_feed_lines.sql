-- The rent roll as batch 0 and the feed as batch 1.
-- needs: feed_lines
SELECT 0 AS batch, * FROM rent_roll UNION ALL BY NAME SELECT * FROM feed_lines
