SELECT *, make_timestamp(year(order_ts), month(order_ts), 1, 0, 0, 0) AS order_month
FROM order_header WHERE order_total > 0
