-- Requested competitions of a wrong form.
SELECT * FROM {{request_rejects}} WHERE argument = 'competition_ids'
