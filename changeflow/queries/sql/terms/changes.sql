-- The distinct feed rows of the four known types.
SELECT DISTINCT * FROM feed_rows WHERE change_type IN ('update_preimage', 'delete', 'insert', 'update_postimage')
