-- Orders whose client is null (null-safe equality with a null client).
SELECT * FROM client_orders WHERE client_id IS NOT DISTINCT FROM NULL
