FROM five_second_prices
