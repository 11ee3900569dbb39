-- The batches of each run.
SELECT DISTINCT run_id, batch_no, batch_count, batch_start, batch_end FROM {{assign_batches}}
