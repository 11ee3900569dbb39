-- The items of the requests' two lists.
SELECT * FROM {{request_items}} WHERE argument <> 'max_gameweek'
