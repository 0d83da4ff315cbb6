-- The feed in the shape of rental_lines.
SELECT 1 AS batch, feed_id AS line_no, * FROM rent_roll_feed
