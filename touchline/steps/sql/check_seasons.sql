-- Requested seasons of a wrong form.
SELECT * FROM {{request_rejects}} WHERE argument = 'seasons'
