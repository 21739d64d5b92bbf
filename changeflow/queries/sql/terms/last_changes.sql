-- Each key's last change that is not a pre-image.
SELECT * FROM changes WHERE change_type <> 'update_preimage'
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY feed_order DESC) = 1
