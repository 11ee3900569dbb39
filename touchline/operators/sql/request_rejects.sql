-- The request items of a wrong form.
SELECT request_id, argument, item_no, item FROM {{request_items}} WHERE NOT good
