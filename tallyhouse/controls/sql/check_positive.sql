FROM {dedup_order_replays} WHERE least(quantity, unit_price) <= 0
