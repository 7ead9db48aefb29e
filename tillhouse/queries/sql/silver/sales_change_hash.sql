SELECT DISTINCT order_item_id, sha256(array_to_string(watched, '||')) AS fact_record_hash FROM lines
