-- Every row of the store log as stored (a rewrite must keep this multiset).
SELECT * FROM store_events
