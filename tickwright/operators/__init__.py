"""Analytical DataFrame transformations. Each processes all stocks in a single query plan.

Unless an operator documents otherwise, `ticks` must contain valid ticks (see `ticks.valid_ticks`) with the columns
`seq`, `stock`, `price` and `ts`; ticks are not deduplicated; and each stock's ticks are ordered by `ts`, then
`seq`. Stock names are matched exactly, and ties between stocks are broken by name in ascending code point order.
"""
