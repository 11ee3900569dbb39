-- The ids of the stored games that some valid request covers.
SELECT DISTINCT id FROM {{scope_filter}}
