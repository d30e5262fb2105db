-- The warehouse's greatest loaded updated_at.
SELECT max(updated_at)::TIMESTAMP AS mark FROM wide_orders
