SELECT day, payment_count * $price AS cash_in FROM ($daily_payments)
