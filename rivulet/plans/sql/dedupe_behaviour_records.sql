-- Distinct rows of the behaviour feed.
SELECT DISTINCT * FROM behaviour_feed
