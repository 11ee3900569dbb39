-- Each staged game's first loadable row.
SELECT * FROM {{loadable_rows}} QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id) = 1
