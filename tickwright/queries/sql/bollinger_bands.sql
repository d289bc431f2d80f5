SELECT stock, (mean + 2 * std)::DOUBLE AS upper_band, (mean - 2 * std)::DOUBLE AS lower_band,
       mean::DOUBLE AS middle_band, (4 * std)::DOUBLE AS band_width, latest::DOUBLE AS current_price, signal
FROM history_stats
