SELECT stock, price, ts_us FROM judged_lines WHERE accepted
