-- uses: stage_order_header
FROM stage_order_header WHERE truck_id = 1
