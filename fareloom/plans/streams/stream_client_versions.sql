-- The stream ends up with the client dimension.
SELECT * FROM dim_clients
